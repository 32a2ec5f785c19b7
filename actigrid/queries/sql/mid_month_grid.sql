-- The padded rows of the 14th to the 16th of any month.
-- uses: pad_to_whole_days, grid_calendar
SELECT p.*
FROM pad_to_whole_days p JOIN grid_calendar c USING (series_id, day_index, slot)
WHERE c."day" IN (14, 15, 16)
