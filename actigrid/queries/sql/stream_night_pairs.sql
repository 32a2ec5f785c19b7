-- uses: annotated_nights
SELECT
    series_id, night, onset_step, wakeup_step,
    CASE
        WHEN NOT has_both THEN 'waiting'
        WHEN onset_step IS NULL OR wakeup_step IS NULL THEN 'unscored'
        WHEN wakeup_step <= onset_step THEN 'invalid'
        ELSE 'complete'
    END AS status,
    if(status = 'complete', (wakeup_step - onset_step) / 12, NULL) AS sleep_minutes
FROM annotated_nights
