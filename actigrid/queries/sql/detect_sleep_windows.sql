-- uses: unscored as samples, still_bouts
WITH parted AS (
    SELECT
        *,
        first_step - lag(last_step) OVER (PARTITION BY series_id ORDER BY first_step) > 720 AS apart
    FROM still_bouts
),
chains AS (
    SELECT
        series_id, min(first_step) AS onset, max(last_step) AS wakeup, wakeup - onset + 1 AS length,
        sum(last_step - first_step + 1) / length AS score
    FROM (
        SELECT *, count(*) FILTER (apart) OVER (PARTITION BY series_id ORDER BY first_step) AS n
        FROM parted
    )
    GROUP BY series_id, n
    HAVING length >= 360
),
longest AS (
    SELECT c.*
    FROM chains c JOIN placed_samples s ON s.series_id = c.series_id AND s.step = c.onset
    QUALIFY row_number() OVER (
        PARTITION BY c.series_id, (pos + 8640) // 17280 ORDER BY length DESC, onset
    ) = 1
)
SELECT row_number() OVER (ORDER BY series_id, step) - 1 AS row_id, *
FROM (
    SELECT series_id, unnest([onset, wakeup]) AS step, unnest(['onset', 'wakeup']) AS event, score
    FROM longest
)
