-- The annotations after the scorers' edits, with their place in the log.
-- uses: merge_annotation_edits
SELECT
    series_id, night, event, step, event_start AS wall_clock,
    row_number() OVER (PARTITION BY series_id ORDER BY night, event <> 'onset', event) AS place
FROM merge_annotation_edits
