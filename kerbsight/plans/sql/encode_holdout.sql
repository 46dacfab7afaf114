-- The test rows with their label and features.
-- uses: encoded_rows
SELECT * EXCLUDE (split_name) FROM encoded_rows WHERE split_name = 'test'
