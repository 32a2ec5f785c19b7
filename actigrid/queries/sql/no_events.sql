-- An empty stand-in for the effective events.
SELECT '' AS series_id, 0::BIGINT AS step2, NULL::TIMESTAMP AS event_end, 0 AS target WHERE false
