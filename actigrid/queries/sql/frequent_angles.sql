-- uses: samples
SELECT anglez, count(*) AS estimate, (SELECT count(anglez) FROM samples) AS n_total
FROM samples
WHERE anglez IS NOT NULL
GROUP BY anglez
HAVING 1000 * count(*) >= (SELECT count(anglez) FROM samples)
