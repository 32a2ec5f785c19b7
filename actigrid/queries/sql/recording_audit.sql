-- uses: samples
SELECT
    series_id,
    max(n) AS n_rows,
    count(*) AS n_samples,
    min(step) AS first_step,
    max(step) AS last_step,
    arg_min(event_start, step) AS start_time,
    arg_max(event_start, step) AS end_time,
    last_step - first_step + 1 - n_samples AS missing_steps,
    n_samples - count(anglez) AS null_anglez,
    n_samples - count(enmo) AS null_enmo,
    first_step = 0 AND missing_steps = 0 AND n_rows = n_samples AS regular
FROM samples
JOIN (SELECT series_id, count(*) AS n FROM wrist_samples GROUP BY ALL) USING (series_id)
GROUP BY series_id
