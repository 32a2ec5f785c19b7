-- uses: placed_samples, annotations
SELECT
    event, distance::INT AS distance,
    count(*) AS n_pairs, avg(movement) AS mean_movement, avg(enmo) AS mean_enmo
FROM (SELECT *, unnest(range(-360, 361)) AS distance FROM annotations) a
JOIN placed_samples s ON s.series_id = a.series_id AND s.step = a.step + distance
WHERE event IN ('onset', 'wakeup')
GROUP BY ALL
