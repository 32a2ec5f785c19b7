-- uses: samples
SELECT
    series_id, step,
    lag(step) OVER by_step AS previous_step,
    step - previous_step - 1 AS missing_steps,
    offset_minutes - lag(offset_minutes) OVER by_step AS offset_change_minutes,
    date_sub('second', lag(utc_time) OVER by_step, utc_time) - 5 * (step - previous_step)
        AS jump_seconds
FROM samples
WINDOW by_step AS (PARTITION BY series_id ORDER BY step)
QUALIFY missing_steps <> 0 OR offset_change_minutes <> 0 OR jump_seconds <> 0
