-- uses: placed_samples, annotations
WITH reviewed AS (
    SELECT series_id, night, event, step FROM annotations
    WHERE step IS NOT NULL AND event IN ('onset', 'wakeup')
        AND series_id IN (SELECT series_id FROM placed_samples)
),
nearby AS (
    SELECT r.*, s.step AS sample_step, ln(1 + s.movement) AS level
    FROM reviewed r JOIN placed_samples s USING (series_id)
    WHERE s.is_valid AND s.step BETWEEN r.step - 360 AND r.step + 360
),
cuts AS (
    SELECT
        series_id, night, event, step, cut, is_sample, count(*) AS n_samples,
        sqrt(count_if(sample_step < cut) * count_if(sample_step >= cut) / count(*))
            * (avg(level) FILTER (sample_step < cut) - avg(level) FILTER (sample_step >= cut))
            * if(event = 'onset', 1, -1) AS evidence
    FROM (
        SELECT series_id, night, event, sample_step AS cut, true AS is_sample FROM nearby
        UNION ALL
        SELECT series_id, night, event, step, false FROM reviewed
    )
    JOIN nearby USING (series_id, night, event)
    GROUP BY series_id, night, event, step, cut, is_sample
),
best AS (
    SELECT * FROM cuts WHERE is_sample AND evidence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, night, event ORDER BY round(evidence, 6) DESC, abs(cut - step), cut
    ) = 1
)
SELECT
    r.*, coalesce(own.n_samples, 0) AS n_samples, own.evidence,
    best.cut AS best_step, best.evidence AS best_evidence
FROM reviewed r
LEFT JOIN (FROM cuts WHERE NOT is_sample) own USING (series_id, night, event)
LEFT JOIN best USING (series_id, night, event)
