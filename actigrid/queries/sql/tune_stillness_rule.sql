-- uses: labelled_samples
WITH limits AS (SELECT unnest([0.125, 0.25, 0.5, 1, 2, 5])::DOUBLE AS max_movement),
settings AS (SELECT *, unnest([12, 60, 180, 360]) AS min_samples FROM limits),
still_runs AS (
    SELECT
        max_movement, count(*) AS n_samples,
        count(*) FILTER (target = 0) AS n_asleep, count(*) FILTER (target = 1) AS n_awake
    FROM (
        SELECT
            series_id, max_movement, target,
            step - row_number() OVER (PARTITION BY series_id, max_movement ORDER BY step) AS run
        FROM labelled_samples JOIN limits ON movement < max_movement
        WHERE is_valid
    )
    GROUP BY series_id, max_movement, run
),
counts AS (
    SELECT
        *,
        (SELECT count(*) FROM labelled_samples WHERE is_valid AND target = 1) - false_asleep
            AS true_awake,
        (SELECT count(*) FROM labelled_samples WHERE is_valid AND target = 0) - true_asleep
            AS false_awake
    FROM (
        SELECT
            s.max_movement, min_samples,
            coalesce(sum(n_asleep), 0)::BIGINT AS true_asleep,
            coalesce(sum(n_awake), 0)::BIGINT AS false_asleep
        FROM settings s
        LEFT JOIN still_runs r ON r.max_movement = s.max_movement AND n_samples >= min_samples
        GROUP BY ALL
    )
),
agreement AS (
    SELECT
        *,
        nullif(true_asleep + false_asleep + true_awake + false_awake, 0) AS n,
        (true_asleep + false_asleep) / n * (true_asleep + false_awake) / n
            + (true_awake + false_awake) / n * (true_awake + false_asleep) / n AS chance,
        ((true_asleep + true_awake) / n - chance) / nullif(1 - chance, 0) AS kappa
    FROM counts
)
SELECT
    * EXCLUDE (n, chance),
    kappa IS NOT NULL AND row_number() OVER (
        ORDER BY round(kappa, 6) DESC NULLS LAST, max_movement, min_samples
    ) = 1 AS best
FROM agreement
