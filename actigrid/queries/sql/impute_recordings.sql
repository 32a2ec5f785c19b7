-- uses: placed_samples
WITH steps AS (
    SELECT series_id, unnest(generate_series(min(step), max(step))) AS step
    FROM placed_samples GROUP BY series_id
),
trusted AS (
    SELECT
        series_id, step, unnest(['anglez', 'enmo']) AS reading,
        unnest([if(is_repeat, NULL, anglez), if(is_repeat, NULL, enmo)]) AS measured
    FROM steps LEFT JOIN placed_samples USING (series_id, step)
),
surrounded AS (
    SELECT
        *,
        max(if(measured IS NULL, NULL, step)) OVER forward AS step_before,
        min(if(measured IS NULL, NULL, step)) OVER backward AS step_after,
        last_value(measured IGNORE NULLS) OVER forward AS value_before,
        last_value(measured IGNORE NULLS) OVER backward AS value_after,
        avg(measured) OVER (PARTITION BY series_id, reading, step % 17280) AS usual
    FROM trusted
    WINDOW forward AS (PARTITION BY series_id, reading ORDER BY step),
        backward AS (PARTITION BY series_id, reading ORDER BY step DESC)
),
filled AS (
    SELECT
        series_id, step, reading,
        CASE
            WHEN measured IS NOT NULL THEN 'measured'
            WHEN step_after - step_before <= 180 THEN 'interpolated'
            WHEN usual IS NOT NULL THEN 'profile'
            ELSE 'none'
        END AS source,
        CASE source
            WHEN 'measured' THEN measured
            WHEN 'interpolated' THEN value_before
                + (value_after - value_before) * (step - step_before) / (step_after - step_before)
            ELSE usual
        END AS value
    FROM surrounded
)
SELECT
    series_id, step, a.value AS anglez, a.source AS anglez_source,
    e.value AS enmo, e.source AS enmo_source
FROM filled a JOIN filled e USING (series_id, step)
WHERE a.reading = 'anglez' AND e.reading = 'enmo'
