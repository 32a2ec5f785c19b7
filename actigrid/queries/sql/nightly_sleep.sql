-- uses: annotated_nights
SELECT
    series_id, night, onset_step, wakeup_step, onset_time, wakeup_time,
    (wakeup_step - onset_step) / 12 AS sleep_minutes,
    (onset_time - INTERVAL 12 HOUR)::DATE AS night_date,
    date_sub('second', night_date + INTERVAL 12 HOUR, onset_time) / 60 + sleep_minutes / 2
        AS midpoint_minutes,
    isodow(night_date) IN (5, 6) AS weekend
FROM annotated_nights
WHERE wakeup_step > onset_step AND elapsed IS NOT NULL
