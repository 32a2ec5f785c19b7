-- uses: samples, annotations
WITH marks AS (
    SELECT DISTINCT series_id, step FROM annotations
    WHERE step IS NOT NULL AND event IN ('onset', 'wakeup')
),
openings AS (
    SELECT series_id, step - 360 AS clip_start FROM marks m
    WHERE NOT EXISTS (
        FROM marks e WHERE e.series_id = m.series_id AND m.step - e.step BETWEEN 1 AND 721
    )
)
SELECT s.series_id, o.clip_start, s.step, s.event_start, s.anglez, s.enmo
FROM samples s ASOF JOIN openings o ON s.series_id = o.series_id AND s.step >= o.clip_start
WHERE EXISTS (FROM marks m WHERE m.series_id = s.series_id AND abs(s.step - m.step) <= 360)
