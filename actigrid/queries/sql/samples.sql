-- The distinct scored samples, with their times parsed.
SELECT *, event_start - to_minutes(offset_minutes) AS utc_time
FROM (
    SELECT DISTINCT
        series_id, step, anglez, enmo,
        "timestamp"[1:19]::TIMESTAMP AS event_start,
        ("timestamp"[20:20] || '1')::INT
            * ("timestamp"[21:22]::INT * 60 + "timestamp"[23:24]::INT) AS offset_minutes
    FROM wrist_samples
)
