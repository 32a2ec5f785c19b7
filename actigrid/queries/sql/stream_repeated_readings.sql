-- uses: placed_samples
SELECT
    series_id, step, anglez,
    copies - 1 AS anglez_numrepeat,
    min(step) OVER (PARTITION BY series_id, slot, anglez + 0.0) AS first_step
FROM placed_samples
WHERE is_repeat
