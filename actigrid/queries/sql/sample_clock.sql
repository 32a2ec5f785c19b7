-- uses: placed_samples
SELECT
    series_id, step, event_start, row_index, slot, day_index, dayofweek,
    dayofweek % 7 AS wrapped_weekday
FROM placed_samples
