WITH trimmed AS (
    SELECT line_id, if(ends_with(line, chr(13)), line[1:-2], line) AS line FROM annotation_lines
),
fields AS (
    SELECT
        line_id,
        list_transform(
            string_split(line, ','), lambda f: nullif(regexp_replace(f, '^"(.*)"$', '\1'), '')
        ) AS f
    FROM trimmed
    WHERE line NOT IN ('', 'series_id,night,event,step,timestamp')
),
good AS (
    SELECT * FROM fields
    WHERE len(f) = 5
        AND regexp_full_match(f[1], '[0-9a-f]{12}')
        AND regexp_full_match(f[2], '[0-9]{1,9}')
        AND f[3] IN ('onset', 'wakeup')
        AND (f[4] IS NULL OR regexp_full_match(f[4], '[0-9]{1,15}(\.0)?'))
        AND (f[5] IS NULL OR (
            regexp_full_match(f[5], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d{4}')
            AND try_cast(f[5][1:10] AS DATE) IS NOT NULL
        ))
)
SELECT
    line_id,
    good.f IS NOT NULL AS accepted,
    good.f[1] AS series_id,
    good.f[2]::BIGINT AS night,
    good.f[3] AS event,
    good.f[4]::BIGINT AS step,
    good.f[5][1:19]::TIMESTAMP AS event_start
FROM fields LEFT JOIN good USING (line_id)
