-- uses: placed_samples
SELECT
    series_id, min(step) AS first_step, max(step) AS last_step,
    arg_min(event_start, step) AS start_time, avg(enmo) AS mean_enmo
FROM (
    SELECT *, step - row_number() OVER (PARTITION BY series_id ORDER BY step) AS run
    FROM placed_samples WHERE is_valid AND movement < 5
)
GROUP BY series_id, run
HAVING count(*) >= 60
