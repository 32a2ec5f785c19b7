-- uses: placed_samples
SELECT
    series_id, step,
    avg(movement) OVER one AS mean_1min,
    avg(movement) OVER fifteen AS mean_15min,
    avg(movement) OVER thirty AS mean_30min,
    median(movement) OVER one AS median_1min,
    max(enmo) OVER fifteen AS max_enmo_15min
FROM placed_samples
WINDOW
    one AS (PARTITION BY series_id ORDER BY step RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING),
    fifteen AS (PARTITION BY series_id ORDER BY step RANGE BETWEEN 90 PRECEDING AND 90 FOLLOWING),
    thirty AS (PARTITION BY series_id ORDER BY step RANGE BETWEEN 180 PRECEDING AND 180 FOLLOWING)
