WITH states AS (
    SELECT DISTINCT
        series_id, night, event, edit_id, edited_at, NOT withdrawn AS present,
        if(withdrawn, NULL, step) AS step, if(withdrawn, NULL, "timestamp") AS "timestamp"
    FROM annotation_edits
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY series_id, night, event, edited_at)
    UNION
    SELECT series_id, night, event, NULL, NULL, true, step, "timestamp" FROM sleep_annotations
),
changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY series_id, night, event ORDER BY edited_at NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER in_time
        OR step IS DISTINCT FROM lag(step) OVER in_time
        OR "timestamp" IS DISTINCT FROM lag("timestamp") OVER in_time
)
SELECT
    series_id, night, event, (sum(present::INT) OVER by_time)::INT AS version,
    step::BIGINT AS step, "timestamp"[1:19]::TIMESTAMP AS event_start, edit_id,
    edited_at AS valid_from, lead(edited_at) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY series_id, night, event ORDER BY edited_at NULLS FIRST)
QUALIFY present
