-- Samples with their place on the grid, their movement and their repeats.
-- uses: samples
SELECT
    *,
    pos % 17280 AS slot,
    pos // 17280 AS day_index,
    (isodow(t0) - 1 + pos // 17280 % 7)::INT AS dayofweek,
    copies = 1 AS is_valid,
    copies > 1 AS is_repeat
FROM (
    SELECT
        *,
        first(event_start) OVER by_step AS t0,
        step + date_sub('second', date_trunc('day', t0), t0) // 5 AS pos,
        row_number() OVER by_step - 1 AS row_index,
        coalesce(abs(anglez - lag(anglez) OVER by_step), 0) AS movement,
        count(anglez) OVER (PARTITION BY series_id, step % 17280, anglez + 0.0) AS copies
    FROM samples
    WINDOW by_step AS (PARTITION BY series_id ORDER BY step)
)
