-- Placed samples with both targets.
-- uses: band_hits
SELECT
    s.*,
    e.event_end,
    coalesce(
        last_value(e.target IGNORE NULLS) OVER (PARTITION BY s.series_id ORDER BY s.step), -1
    ) AS target,
    b.target_sw
FROM placed_samples s
LEFT JOIN effective_events e ON s.series_id = e.series_id AND s.step = e.step2
LEFT JOIN (SELECT series_id, step, sum(worth)::INT AS target_sw FROM band_hits GROUP BY ALL) b
    ON s.series_id = b.series_id AND s.step = b.step
