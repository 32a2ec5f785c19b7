WITH checked AS (
    SELECT arrival_id, list_filter([
        if(regexp_full_match(series_id, '[0-9a-f]{12}'), NULL, 'series_id'),
        if(step >= 0, NULL, 'step'),
        if(
            "timestamp" SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d{4}'
                AND try_cast("timestamp"[1:10] AS DATE) IS NOT NULL,
            NULL, 'timestamp'
        ),
        if(isnan(anglez) OR abs(anglez) > 90, 'anglez', NULL),
        if(NOT isfinite(enmo) OR enmo < 0, 'enmo', NULL)
    ], lambda name: name IS NOT NULL) AS broken
    FROM late_samples
)
SELECT DISTINCT arrival_id, coalesce(broken[1], 'ok') AS verdict, len(broken)::INT AS n_broken
FROM checked
