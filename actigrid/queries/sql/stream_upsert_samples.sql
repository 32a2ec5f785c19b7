-- uses: winning_uploads
SELECT
    series_id, step, arrival_id, event_start, anglez, enmo,
    (epoch_us(received_at) - epoch_us(strptime("timestamp", '%Y-%m-%dT%H:%M:%S%z'))) // 1000000
        AS delay_seconds
FROM winning_uploads
