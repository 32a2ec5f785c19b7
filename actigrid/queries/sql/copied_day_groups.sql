-- uses: repeat_source_days
WITH RECURSIVE links AS (
    SELECT series_id, unnest([day_index, source_day]) AS a, unnest([source_day, day_index]) AS b
    FROM repeat_source_days WHERE n_slots >= 180
),
reachable AS (
    SELECT DISTINCT series_id, day_index, day_index AS a FROM placed_samples
    UNION
    SELECT series_id, day_index, b FROM reachable JOIN links USING (series_id, a)
)
SELECT series_id, day_index, min(a) AS group_day, count(*) AS group_size
FROM reachable
GROUP BY ALL
