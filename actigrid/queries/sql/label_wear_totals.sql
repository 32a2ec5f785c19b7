-- uses: labelled_samples
SELECT
    coalesce(id, 'all') AS series_id,
    coalesce(label, 'all') AS state,
    coalesce(kind, 'all') AS quality,
    count(*) AS n_samples,
    count(DISTINCT counted) AS n_series,
    count(*) / (SELECT count(*) FROM samples) AS share
FROM (
    SELECT
        series_id AS id, series_id AS counted,
        ['unknown', 'asleep', 'awake'][target + 2] AS label,
        CASE copies WHEN 0 THEN 'absent' WHEN 1 THEN 'valid' ELSE 'repeated' END AS kind
    FROM labelled_samples
)
GROUP BY CUBE (id, label, kind)
HAVING count(*) > 0
