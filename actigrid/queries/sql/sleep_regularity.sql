-- uses: label_samples
SELECT
    a.series_id,
    count(*) FILTER (a.target >= 0 AND b.target >= 0) AS n_pairs,
    count(*) FILTER (a.target >= 0 AND a.target = b.target) AS n_same,
    200 * n_same / nullif(n_pairs, 0) - 100 AS regularity
FROM label_samples a
LEFT JOIN label_samples b ON a.series_id = b.series_id AND a.step + 17280 = b.step
GROUP BY a.series_id
