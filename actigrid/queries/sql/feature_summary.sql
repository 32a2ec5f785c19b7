-- uses: build_features
SELECT
    feature, target::INT AS target,
    count(x) AS n_values, count(*) - count(x) AS n_null,
    min(x) AS minimum, max(x) AS maximum, avg(x) AS mean, stddev_pop(x) AS sd
FROM (FROM build_features WHERE NOT is_pad)
UNPIVOT INCLUDE NULLS (x FOR feature IN (
    daily_step, anglez, enmo, dayofweek, anglez_nanexist, anglez_nancounter, anglez_daycounter,
    anglez_daymean, anglez_daystd, step_count, axay, az
))
GROUP BY ALL
