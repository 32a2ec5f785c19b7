-- uses: padded_grid
SELECT
    series_id, day_index // 7 AS week_index, slot,
    max(copies - 1) FILTER (day_index % 7 = 0) AS dt_0,
    max(copies - 1) FILTER (day_index % 7 = 1) AS dt_1,
    max(copies - 1) FILTER (day_index % 7 = 2) AS dt_2,
    max(copies - 1) FILTER (day_index % 7 = 3) AS dt_3,
    max(copies - 1) FILTER (day_index % 7 = 4) AS dt_4,
    max(copies - 1) FILTER (day_index % 7 = 5) AS dt_5,
    max(copies - 1) FILTER (day_index % 7 = 6) AS dt_6
FROM padded_grid
GROUP BY ALL
