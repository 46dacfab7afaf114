-- The complete, distinct readings with a plausible temperature.
SELECT DISTINCT * EXCLUDE (row_no)
FROM weather_features
WHERE COLUMNS(*)::VARCHAR NOT LIKE '%nan' AND temp_c > -20 AND temp_c < 50
