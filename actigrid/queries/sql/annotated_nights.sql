-- Each night's onset and wakeup side by side.
-- uses: annotations
SELECT
    series_id, night,
    o.event IS NOT NULL AND w.event IS NOT NULL AS has_both,
    o.step AS onset_step, w.step AS wakeup_step,
    o.wall_clock AS onset_time, w.wall_clock AS wakeup_time,
    w.utc_second - o.utc_second AS elapsed
FROM (SELECT * FROM annotations WHERE event = 'onset') o
FULL JOIN (SELECT * FROM annotations WHERE event = 'wakeup') w USING (series_id, night)
