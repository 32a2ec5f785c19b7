-- uses: placed_samples
WITH hourly AS (
    SELECT
        series_id, day_index, slot // 720 AS h,
        count(*) AS n, avg(least(ln(1 + enmo), 5)) AS activity
    FROM placed_samples WHERE is_valid AND enmo IS NOT NULL GROUP BY ALL
),
worn AS (
    SELECT series_id, day_index, avg(activity) AS usual, unnest(range(24)) AS h
    FROM hourly GROUP BY series_id, day_index HAVING count(*) >= 12
)
SELECT
    series_id, day_index, h::INT AS hour_of_day,
    coalesce(n, 0) AS n_samples, coalesce(activity, usual) AS activity
FROM worn LEFT JOIN hourly USING (series_id, day_index, h)
