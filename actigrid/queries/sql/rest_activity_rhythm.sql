-- uses: day_activity_profiles
WITH overall AS (
    SELECT
        a.series_id, count(*) // 24 AS n_days,
        if(var_pop(a.activity) < 1e-15, NULL, var_pop(a.activity)) AS v,
        avg((b.activity - a.activity) ** 2) AS change
    FROM day_activity_profiles a
    LEFT JOIN day_activity_profiles b ON a.series_id = b.series_id
        AND a.day_index * 24 + a.hour_of_day + 1 = b.day_index * 24 + b.hour_of_day
    GROUP BY a.series_id
),
mean_day AS (
    SELECT series_id, list(mean ORDER BY hour_of_day) AS means, var_pop(mean) AS between_hours
    FROM (
        SELECT series_id, hour_of_day, avg(activity) AS mean FROM day_activity_profiles GROUP BY ALL
    )
    GROUP BY series_id
)
SELECT
    series_id, n_days, between_hours / v AS stability, change / v AS variability,
    list_min(list_transform(range(24), lambda h: list_avg((means || means)[h + 1:h + 5]))) AS l5,
    list_max(list_transform(range(24), lambda h: list_avg((means || means)[h + 1:h + 10]))) AS m10,
    (m10 - l5) / nullif(m10 + l5, 0) AS amplitude
FROM overall JOIN mean_day USING (series_id)
