-- uses: samples, effective_events
SELECT
    s.series_id, s.step, e.night, e.event,
    coalesce(e.target, -1) AS target,
    s.step - e.step2 AS steps_since,
    coalesce(s.event_start > e.event_end, false) AS expired
FROM samples s ASOF LEFT JOIN effective_events e ON s.series_id = e.series_id AND s.step >= e.step2
