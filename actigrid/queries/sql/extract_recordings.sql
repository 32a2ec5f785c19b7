-- uses: samples, annotations
SELECT
    series_id, coalesce(n_samples, 0) AS n_samples, coalesce(n_annotations, 0) AS n_annotations,
    first_step, last_step, mean_anglez, mean_enmo
FROM (SELECT DISTINCT series_id FROM late_samples WHERE series_id IS NOT NULL)
LEFT JOIN (
    SELECT
        series_id, count(*) AS n_samples, min(step) AS first_step, max(step) AS last_step,
        avg(anglez) AS mean_anglez, avg(enmo) AS mean_enmo
    FROM samples GROUP BY series_id
) USING (series_id)
LEFT JOIN (
    SELECT series_id, count(*) AS n_annotations FROM annotations GROUP BY series_id
) USING (series_id)
