-- The training rows with their label and features.
-- uses: encoded_rows
SELECT * EXCLUDE (is_fallback, split_name) FROM encoded_rows WHERE split_name = 'train'
