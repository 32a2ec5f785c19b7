-- uses: samples, effective_events
SELECT
    s.series_id, night, event, target,
    count(*) AS n_samples, max(step) AS last_step, avg(enmo) AS mean_enmo
FROM samples s ASOF JOIN effective_events e ON s.series_id = e.series_id AND s.step >= e.step2
GROUP BY ALL
