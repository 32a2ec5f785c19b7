-- uses: samples, clean_annotations
WITH minutes AS (
    SELECT
        series_id, samples.step // 12 AS step, arg_min(event_start, samples.step) AS event_start,
        quantile_disc(anglez, 0.5) AS anglez, avg(enmo) AS enmo
    FROM samples
    GROUP BY 1, 2
),
placed AS (
    SELECT
        *,
        first(event_start) OVER by_step AS t0,
        step + date_sub('minute', date_trunc('day', t0), t0) AS pos,
        row_number() OVER by_step AS row_index,
        count(anglez) OVER (PARTITION BY series_id, step % 1440, anglez + 0.0) AS copies
    FROM minutes
    WINDOW by_step AS (PARTITION BY series_id ORDER BY step)
),
marks AS (
    SELECT p.series_id, p.row_index, arg_max(c.target, a.place) AS target
    FROM clean_annotations c
    JOIN annotations a USING (series_id, night, event)
    JOIN placed p ON p.series_id = c.series_id AND p.step = floor(c.step2 / 12)
    GROUP BY ALL
),
bands(low, high, worth) AS (
    VALUES (0, 0, 11), (1, 1, 10), (2, 3, 9), (4, 5, 8), (6, 10, 6), (11, 15, 4), (16, 20, 3),
        (21, 25, 2), (26, 30, 1)
),
hits AS (
    SELECT DISTINCT series_id, row_index - distance AS row_index, sign(distance) AS side, worth
    FROM (SELECT *, unnest(range(-30, 31)) AS distance FROM marks)
    JOIN bands ON abs(distance) BETWEEN low AND high
)
SELECT
    series_id, step, event_start, anglez, enmo,
    pos // 1440 AS day_index, pos % 1440 AS slot, copies - 1 AS anglez_numrepeat,
    coalesce(
        last_value(marks.target IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY step), -1
    ) AS target,
    target_sw
FROM placed
LEFT JOIN marks USING (series_id, row_index)
LEFT JOIN (SELECT series_id, row_index, sum(worth)::INT AS target_sw FROM hits GROUP BY ALL)
    USING (series_id, row_index)
