-- The newest valid upload of each sample.
-- uses: validate_late_samples
SELECT *, "timestamp"[1:19]::TIMESTAMP AS event_start
FROM late_samples
WHERE arrival_id IN (SELECT arrival_id FROM validate_late_samples WHERE verdict = 'ok')
QUALIFY row_number() OVER (
    PARTITION BY series_id, step ORDER BY received_at DESC, arrival_id DESC
) = 1
