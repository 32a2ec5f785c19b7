-- uses: samples, unscored
SELECT source, series_id, step, event_start, offset_minutes, utc_time, anglez, enmo
FROM (SELECT 'train' AS source, * FROM samples UNION ALL SELECT 'test', * FROM unscored)
