-- uses: placed_samples
SELECT
    series_id, width, day_index, slot // width AS epoch,
    count(*) AS n_samples, avg(movement) AS mean_movement,
    avg(anglez) AS mean_anglez, avg(enmo) AS mean_enmo, max(enmo) AS max_enmo
FROM (SELECT *, unnest([12, 180, 360]) AS width FROM placed_samples)
GROUP BY ALL
