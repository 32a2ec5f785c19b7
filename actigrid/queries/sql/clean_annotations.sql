-- uses: annotations
WITH ended AS (
    SELECT
        *, lead(wall_clock) OVER (PARTITION BY series_id ORDER BY place) - INTERVAL 5 SECOND AS end0
    FROM annotations
),
bounded AS (
    SELECT
        *,
        coalesce(wall_clock, end0 - INTERVAL 2 HOUR) AS event_start,
        coalesce(end0, wall_clock + INTERVAL 2 HOUR) AS event_end,
        CASE WHEN event_start IS NULL THEN -1 WHEN event = 'onset' THEN 0 ELSE 1 END AS target,
        720 * date_sub('hour', event_start, event_end) AS length
    FROM ended
)
SELECT
    series_id, night, event, event_start, event_end, target, length,
    coalesce(step, CASE event
        WHEN 'onset' THEN lag(step + length) OVER by_place
        WHEN 'wakeup' THEN lead(step) OVER by_place - length
    END) AS step2,
    11 AS target_sw
FROM bounded
WINDOW by_place AS (PARTITION BY series_id ORDER BY place)
QUALIFY target <> -1 OR lag(length) OVER by_place IS NOT NULL
