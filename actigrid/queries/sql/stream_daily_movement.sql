-- uses: samples
SELECT
    s.series_id, s.event_start::DATE AS calendar_date,
    count(*) AS n_samples,
    count(s.anglez - p.anglez) AS n_changes,
    coalesce(sum(abs(s.anglez - p.anglez)), 0) AS total_change,
    max(s.step) AS last_step,
    last(s.anglez ORDER BY s.step) AS last_anglez
FROM samples s LEFT JOIN samples p ON p.series_id = s.series_id AND p.step = s.step - 1
GROUP BY ALL
