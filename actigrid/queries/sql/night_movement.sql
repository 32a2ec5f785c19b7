-- uses: placed_samples, nightly_sleep
SELECT
    n.series_id, night,
    count(*) AS n_samples,
    count(*) FILTER (is_valid) AS n_valid,
    count(*) FILTER (is_valid AND movement > 5) AS n_turns,
    avg(movement) FILTER (is_valid) AS mean_movement,
    avg(enmo) FILTER (is_valid) AS mean_enmo
FROM nightly_sleep n
JOIN placed_samples s ON s.series_id = n.series_id AND step >= onset_step AND step < wakeup_step
GROUP BY ALL
