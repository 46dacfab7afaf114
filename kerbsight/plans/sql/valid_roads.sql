-- The complete, distinct road rows. NaN is found by its text, because DuckDB decides isnan()
-- from Parquet statistics, which leave NaN out.
SELECT DISTINCT * EXCLUDE (row_no)
FROM road_features
WHERE COLUMNS(*)::VARCHAR NOT LIKE '%nan'
