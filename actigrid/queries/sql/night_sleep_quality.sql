-- uses: placed_samples, nightly_sleep
WITH minutes AS (
    SELECT series_id, step // 12 AS m, max(movement) >= 2 AS restless
    FROM placed_samples WHERE is_valid GROUP BY ALL
),
runs AS (
    SELECT *, m - row_number() OVER (PARTITION BY series_id, restless ORDER BY m) AS run
    FROM minutes
),
flagged AS (
    SELECT *, restless AND m = min(m) OVER whole AND count(*) OVER whole >= 3 AS awakens
    FROM runs
    WINDOW whole AS (PARTITION BY series_id, restless, run)
)
SELECT
    n.series_id, night,
    count(*) FILTER (NOT restless) AS still_minutes,
    count(*) FILTER (restless) AS restless_minutes,
    count(*) FILTER (awakens) AS n_awakenings,
    still_minutes / count(*) AS efficiency
FROM nightly_sleep n
JOIN flagged f ON f.series_id = n.series_id AND 12 * m >= onset_step AND 12 * m < wakeup_step
GROUP BY n.series_id, night
