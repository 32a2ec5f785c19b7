WITH versions AS (
    SELECT series_id, night, event, step, "timestamp", edit_id, edited_at, withdrawn
    FROM annotation_edits
    UNION ALL
    SELECT series_id, night, event, step, "timestamp", NULL, NULL, false FROM sleep_annotations
)
SELECT
    series_id, night, event, step::BIGINT AS step,
    "timestamp"[1:19]::TIMESTAMP AS event_start, edit_id
FROM versions
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY series_id, night, event ORDER BY edited_at DESC NULLS LAST, edit_id DESC
) = 1
