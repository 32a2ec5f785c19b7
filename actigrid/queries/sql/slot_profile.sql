-- uses: cross_day_repeats
WITH centred AS (
    SELECT *, avg(if(maybe_not_nan, anglez_valid, NULL)) OVER (PARTITION BY series_id, slot) AS mean
    FROM cross_day_repeats
)
SELECT
    series_id, slot,
    sum("valid")::BIGINT AS valid_sum,
    sum(anglez_valid) AS anglez_sum,
    max(mean) AS anglez_daymean,
    sum(((anglez_valid - mean) * "valid") ** 2) AS anglez_dev_sqr,
    sqrt(anglez_dev_sqr / valid_sum) AS anglez_daystd
FROM centred
GROUP BY series_id, slot
