-- uses: labelled_samples
SELECT
    series_id, min(step) AS first_step, max(step) AS last_step, target,
    lag(target) OVER (PARTITION BY series_id ORDER BY min(step)) AS previous_target,
    count(*) AS n_samples, avg(enmo) AS mean_enmo
FROM (
    SELECT *, row_index - row_number() OVER (PARTITION BY series_id, target ORDER BY step) AS run
    FROM labelled_samples
)
GROUP BY series_id, target, run
