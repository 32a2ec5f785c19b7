-- uses: samples, effective_events
SELECT
    c.series_id, c.night, c.event, c.step2,
    CASE
        WHEN low IS NULL THEN 'no_series'
        WHEN c.step2 IS NULL THEN 'no_step'
        WHEN c.step2 NOT BETWEEN low AND high THEN 'outside'
        WHEN s.step IS NULL THEN 'in_gap'
        WHEN e.step2 IS NULL THEN 'shadowed'
        ELSE 'attached'
    END AS status,
    date_sub('second', s.event_start, c.event_start) AS clock_error_seconds
FROM clean_annotations c
LEFT JOIN effective_events e USING (series_id, night, event)
LEFT JOIN (SELECT series_id, min(step) AS low, max(step) AS high FROM samples GROUP BY ALL) x
    USING (series_id)
LEFT JOIN samples s ON s.series_id = c.series_id AND s.step = c.step2
