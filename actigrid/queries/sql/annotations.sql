-- The distinct annotations, with their times parsed and their place in the log.
SELECT
    series_id, night, event, step::BIGINT AS step,
    "timestamp"[1:19]::TIMESTAMP AS wall_clock,
    epoch(strptime("timestamp", '%Y-%m-%dT%H:%M:%S%z'))::BIGINT AS utc_second,
    row_number() OVER (PARTITION BY series_id ORDER BY night, event <> 'onset', event) AS place
FROM (SELECT DISTINCT * FROM sleep_annotations)
