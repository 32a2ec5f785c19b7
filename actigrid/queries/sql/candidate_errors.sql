-- uses: annotations
SELECT
    row_id, night,
    c.step - a.step AS error_steps,
    if(a.step IS NULL, NULL, len(list_filter(
        [1, 12, 36, 60, 90, 120, 150, 180, 240, 300, 360], lambda x: abs(c.step - a.step) <= x
    )))::INT AS worth
FROM event_candidates c
LEFT JOIN (FROM annotations WHERE step IS NOT NULL) a USING (series_id, event)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY abs(error_steps), a.step, night) = 1
