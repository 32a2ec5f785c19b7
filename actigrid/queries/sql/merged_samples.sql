-- The samples after the valid uploads.
-- uses: winning_uploads
SELECT DISTINCT series_id, step, anglez, enmo, "timestamp"[1:19]::TIMESTAMP AS event_start
FROM wrist_samples ANTI JOIN winning_uploads USING (series_id, step)
UNION ALL
SELECT series_id, step, anglez, enmo, event_start FROM winning_uploads
