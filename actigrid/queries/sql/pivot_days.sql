-- uses: padded_grid
SELECT
    series_id, day_index // 7 AS week_index, slot,
    max(anglez) FILTER (day_index % 7 = 0) AS ts_0,
    max(anglez) FILTER (day_index % 7 = 1) AS ts_1,
    max(anglez) FILTER (day_index % 7 = 2) AS ts_2,
    max(anglez) FILTER (day_index % 7 = 3) AS ts_3,
    max(anglez) FILTER (day_index % 7 = 4) AS ts_4,
    max(anglez) FILTER (day_index % 7 = 5) AS ts_5,
    max(anglez) FILTER (day_index % 7 = 6) AS ts_6,
    max(mask) FILTER (day_index % 7 = 0) AS m_0,
    max(mask) FILTER (day_index % 7 = 1) AS m_1,
    max(mask) FILTER (day_index % 7 = 2) AS m_2,
    max(mask) FILTER (day_index % 7 = 3) AS m_3,
    max(mask) FILTER (day_index % 7 = 4) AS m_4,
    max(mask) FILTER (day_index % 7 = 5) AS m_5,
    max(mask) FILTER (day_index % 7 = 6) AS m_6
FROM padded_grid
GROUP BY ALL
