-- uses: padded_grid
WITH spanned AS (
    SELECT series_id, unnest(range(min(day_index), max(day_index) + 1)) AS day_index
    FROM placed_samples GROUP BY series_id
)
SELECT
    series_id, day_index,
    count(*) FILTER (copies = 1) AS n_valid,
    count(*) FILTER (copies > 1) AS n_repeated,
    count(*) FILTER (mask = 0 AND NOT is_pad) AS n_null,
    count(*) FILTER (is_pad) AS n_pad,
    17280 - count(slot) AS n_missing,
    n_valid / 720 AS wear_hours
FROM spanned LEFT JOIN padded_grid USING (series_id, day_index)
GROUP BY series_id, day_index
