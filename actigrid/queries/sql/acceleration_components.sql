-- uses: samples
SELECT series_id, step, sqrt((coalesce(enmo, 0) + 1) ** 2 / (1 + t ** 2)) AS axay, t * axay AS az
FROM (SELECT *, least(greatest(radians(coalesce(anglez, 0)), -0.99999), 0.99999) AS t FROM samples)
