-- uses: labelled_samples
SELECT series_id, step, event_start, slot, dayofweek, event_end, target, target_sw
FROM labelled_samples
