-- uses: samples
SELECT
    series_id,
    time_bucket(INTERVAL 15 MINUTE, utc_time) - to_minutes(back) AS window_start,
    count(*) AS n_samples, avg(enmo) AS mean_enmo, max(enmo) AS max_enmo
FROM (SELECT *, unnest([0, 15]) AS back FROM samples)
GROUP BY ALL
