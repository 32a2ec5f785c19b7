-- uses: padded_grid
SELECT
    series_id, day_index, slot,
    day(dated)::INT AS "day", month(dated)::INT AS "month", year(dated)::INT AS "year",
    strftime(dated, 'ts_%Y%-m%-d') AS time_label,
    strftime(dated, 'm_%Y%-m%-d') AS mask_label,
    strftime(dated, 'dt_%Y%-m%-d') AS delta_label
FROM padded_grid
