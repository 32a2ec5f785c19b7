-- The padded rows whose days are compared with each other: all of them.
-- uses: pad_to_whole_days
SELECT * FROM pad_to_whole_days
