-- uses: placed_samples
SELECT
    series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY round(deviation, 6) DESC, step)::INT
        AS place,
    step, movement, slot_mean, deviation
FROM (
    SELECT
        *, avg(movement) OVER (PARTITION BY series_id, slot) AS slot_mean,
        movement - slot_mean AS deviation
    FROM placed_samples WHERE is_valid
)
WHERE round(deviation, 6) > 0
QUALIFY place <= 10
