-- uses: nightly_sleep
SELECT
    series_id,
    count(*) AS n_nights,
    median(sleep_minutes) AS median_minutes,
    avg(midpoint_minutes) AS mean_midpoint,
    stddev_pop(midpoint_minutes) AS sd_midpoint,
    avg(midpoint_minutes) FILTER (weekend) - avg(midpoint_minutes) FILTER (NOT weekend)
        AS weekend_shift,
    rank() OVER (ORDER BY median(wakeup_step - onset_step) DESC) AS length_rank
FROM nightly_sleep
GROUP BY series_id
