-- uses: compared_grid
WITH counted AS (
    SELECT g.*, if(g.mask = 1, equal.n - 1, -1) AS anglez_numrepeat
    FROM compared_grid g
    LEFT JOIN (
        SELECT series_id, slot, anglez, count(*) AS n FROM compared_grid WHERE mask = 1 GROUP BY ALL
    ) equal USING (series_id, slot, anglez)
)
SELECT
    series_id, day_index, slot, anglez_numrepeat,
    (mask * sum(mask) OVER (PARTITION BY series_id, slot))::BIGINT AS anglez_daycounter,
    sum((anglez_numrepeat > 0)::INT) OVER (PARTITION BY series_id, slot ORDER BY day_index)::BIGINT
        AS anglez_nancounter,
    anglez_numrepeat > 0 AS anglez_nanexist,
    anglez_numrepeat = 0 AS maybe_not_nan,
    maybe_not_nan::INT AS "valid",
    if(maybe_not_nan, diff_anglez, 0) AS anglez_valid
FROM counted
