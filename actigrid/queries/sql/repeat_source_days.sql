-- uses: placed_samples
SELECT
    series_id, day_index, source_day,
    count(*) AS n_slots, min(slot) AS first_slot, max(slot) AS last_slot
FROM placed_samples
JOIN (
    SELECT series_id, slot, anglez, min(day_index) AS source_day FROM placed_samples GROUP BY ALL
) USING (series_id, slot, anglez)
WHERE source_day < day_index
GROUP BY ALL
