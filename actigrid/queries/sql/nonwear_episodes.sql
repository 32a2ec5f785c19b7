-- uses: placed_samples
SELECT
    series_id, min(step) AS first_step, max(step) AS last_step,
    arg_min(event_start, step) AS start_time, arg_max(event_start, step) AS end_time,
    count(*) AS n_samples
FROM (
    SELECT *, sum(is_valid::INT) OVER (PARTITION BY series_id ORDER BY step) AS run
    FROM placed_samples
)
WHERE is_repeat
GROUP BY series_id, run
HAVING n_samples >= 180
