-- uses: samples
WITH active AS (
    SELECT
        *,
        utc_time > lag(utc_time) OVER (PARTITION BY series_id ORDER BY utc_time) + INTERVAL 1 MINUTE
            AS apart
    FROM samples WHERE enmo >= 0.1
)
SELECT
    series_id, min(utc_time) AS first_time, max(utc_time) AS last_time,
    count(*) AS n_samples, max(enmo) AS peak_enmo
FROM (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY series_id ORDER BY utc_time) AS n
    FROM active
)
GROUP BY series_id, n
