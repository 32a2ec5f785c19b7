-- The last repaired annotation at each step.
-- uses: clean_annotations
SELECT c.*
FROM clean_annotations c JOIN annotations a USING (series_id, night, event)
WHERE step2 IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY series_id, step2)
