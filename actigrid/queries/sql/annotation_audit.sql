-- uses: annotated_nights
SELECT series_id, night, 'repeated_row' AS issue
FROM sleep_annotations GROUP BY series_id, night, event HAVING count(*) > 1
UNION
SELECT series_id, night, 'unknown_event' FROM annotations WHERE event NOT IN ('onset', 'wakeup')
UNION
SELECT series_id, night, 'row_missing'
FROM annotations ANTI JOIN (FROM annotated_nights WHERE has_both) USING (series_id, night)
UNION
SELECT series_id, night, 'half_filled' FROM annotations WHERE (step IS NULL) <> (wall_clock IS NULL)
UNION
SELECT series_id, night, 'one_sided' FROM annotated_nights
WHERE has_both AND (onset_step IS NULL) <> (wakeup_step IS NULL)
UNION
SELECT series_id, night, 'not_positive' FROM annotated_nights WHERE wakeup_step <= onset_step
UNION
SELECT series_id, night, 'clock_mismatch' FROM annotated_nights
WHERE elapsed <> 5 * (wakeup_step - onset_step)
UNION
SELECT series_id, night, 'overlap' FROM annotated_nights n
WHERE onset_step <= (
    SELECT max(wakeup_step) FROM annotated_nights WHERE series_id = n.series_id AND night < n.night
)
