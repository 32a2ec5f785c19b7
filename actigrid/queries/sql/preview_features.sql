-- uses: build_features_for_days
SELECT * FROM build_features_for_days
WHERE series_id = (SELECT min(series_id) FROM samples WHERE day(event_start) IN (14, 15, 16))
ORDER BY "index"
LIMIT 5
