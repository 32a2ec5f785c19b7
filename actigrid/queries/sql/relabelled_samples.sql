-- The samples' labels after the scorers' edits.
-- uses: edited_annotations as annotations, label_samples
SELECT * FROM label_samples
