-- uses: labelled_samples
SELECT
    weekday, quarter_hour, sum(n)::BIGINT AS n_samples, count(*) AS n_series,
    avg(enmo) AS mean_enmo, avg(asleep) AS asleep_share
FROM (
    SELECT
        series_id,
        (isodow(event_start) - 1)::INT AS weekday,
        (hour(event_start) * 4 + minute(event_start) // 15)::INT AS quarter_hour,
        count(*) AS n, avg(enmo) AS enmo, avg(1 - target) FILTER (target >= 0) AS asleep
    FROM labelled_samples
    WHERE is_valid AND enmo IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
