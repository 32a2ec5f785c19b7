-- uses: build_features
SELECT
    series_id, day_index,
    count(*) AS n_rows,
    count(*) FILTER (is_pad) AS n_pad,
    min("index") AS first_index,
    max("index") AS last_index,
    count(*) FILTER (NOT is_pad AND target = 0) AS n_asleep,
    count(*) FILTER (anglez_numrepeat > 0) AS n_repeated,
    sum(target_sw)::BIGINT AS total_sw,
    sum(enmo) AS total_enmo
FROM build_features
GROUP BY series_id, day_index
