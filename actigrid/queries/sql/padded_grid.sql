-- Samples and padding, with the date of the nearest sample.
-- uses: placed_samples
WITH ends AS (
    SELECT
        series_id, min(pos) AS low, max(pos) AS high,
        arg_min(event_start, step) AS first_time, arg_max(event_start, step) AS last_time
    FROM placed_samples GROUP BY series_id
),
padding AS (
    SELECT series_id, unnest(range(low // 17280 * 17280, low)) AS pos, first_time AS dated FROM ends
    UNION ALL
    SELECT series_id, unnest(range(high + 1, (high // 17280 + 1) * 17280)), last_time FROM ends
)
SELECT
    series_id, day_index, slot, false AS is_pad, step, event_start,
    coalesce(anglez, 0) AS anglez, coalesce(enmo, 0) AS enmo, (anglez IS NOT NULL)::INT AS mask,
    movement AS diff_anglez, copies, event_start AS dated
FROM placed_samples
UNION ALL
SELECT series_id, pos // 17280, pos % 17280, true, 0, NULL, 0, 0, 0, 0, 0, dated FROM padding
