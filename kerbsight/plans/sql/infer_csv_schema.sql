-- Per file and column, the first type that all its values fit.
-- uses: csv_fields
SELECT
    file_id,
    feed,
    column_name,
    count(text) AS value_count,
    CASE value_count
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (is_int) THEN 'int'
        WHEN count(*) FILTER (is_bigint) THEN 'bigint'
        WHEN count(*) FILTER (is_double) THEN 'double'
        WHEN count(*) FILTER (is_timestamp) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (NOT fits_schema) AS misfit_count
FROM csv_fields
GROUP BY file_id, feed, column_name
