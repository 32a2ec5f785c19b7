-- uses: annotations
WITH unscored_nights AS (
    SELECT
        series_id, night, night - row_number() OVER (PARTITION BY series_id ORDER BY night) AS run
    FROM annotations GROUP BY series_id, night HAVING count(step) = 0
),
runs AS (
    SELECT series_id, min(night) AS first_night, max(night) AS last_night, count(*) AS n_nights
    FROM unscored_nights GROUP BY series_id, run
)
SELECT
    *,
    (SELECT max(step) FROM annotations WHERE series_id = r.series_id AND night < first_night)
        AS step_before,
    (SELECT min(step) FROM annotations WHERE series_id = r.series_id AND night > last_night)
        AS step_after
FROM runs r
