-- uses: ingest_samples
WITH binned AS (
    SELECT source, 'anglez' AS reading, least(floor((anglez + 90) / 10), 17) AS bin
    FROM ingest_samples WHERE anglez IS NOT NULL
    UNION ALL
    SELECT source, 'enmo', len(list_filter(
        [0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1]::DOUBLE[], lambda x: enmo > x
    ))
    FROM ingest_samples WHERE enmo IS NOT NULL
    UNION ALL
    SELECT NULL, 'anglez', unnest(range(18))
    UNION ALL
    SELECT NULL, 'enmo', unnest(range(10))
),
counted AS (
    SELECT
        reading, bin::INT AS bin,
        count(*) FILTER (source = 'train') AS n_train, count(*) FILTER (source = 'test') AS n_test
    FROM binned GROUP BY ALL
)
SELECT
    *,
    (n_train + 1) / sum(n_train + 1) OVER (PARTITION BY reading) AS train_share,
    (n_test + 1) / sum(n_test + 1) OVER (PARTITION BY reading) AS test_share,
    (test_share - train_share) * ln(test_share / train_share) AS drift
FROM counted
