-- The bands that each sample has a mark in: side 1 is ahead, -1 behind, 0 the sample itself.
-- uses: placed_samples, effective_events
WITH marks AS (
    SELECT s.series_id, s.row_index
    FROM placed_samples s JOIN effective_events e ON s.series_id = e.series_id AND s.step = e.step2
),
bands(low, high, worth) AS (
    VALUES (0, 1, 11), (2, 12, 10), (13, 36, 9), (37, 60, 8), (61, 90, 7), (91, 120, 6),
        (121, 150, 5), (151, 180, 4), (181, 240, 3), (241, 300, 2), (301, 360, 1)
)
SELECT DISTINCT s.series_id, s.step, sign(distance) AS side, worth
FROM (SELECT *, unnest(range(-360, 361)) AS distance FROM marks) m
JOIN placed_samples s ON s.series_id = m.series_id AND s.row_index = m.row_index - distance
JOIN bands ON abs(distance) BETWEEN low AND high
