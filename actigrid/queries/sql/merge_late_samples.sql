-- uses: samples, winning_uploads
SELECT series_id, step, event_start, anglez, enmo, 'kept' AS origin
FROM samples ANTI JOIN winning_uploads USING (series_id, step)
UNION ALL
SELECT
    series_id, step, u.event_start, u.anglez, u.enmo,
    if(s.event_start IS NULL, 'added', 'replaced')
FROM winning_uploads u LEFT JOIN samples s USING (series_id, step)
