-- Each field of the data lines with the right number of fields, and the types that it fits.
WITH layouts (feed, names) AS (
    VALUES
        ('groundtruth', [
            'road_segment_id', 'observed_at', 'max_capacity', 'occupied', 'available'
        ]),
        ('weather_features', [
            'road_segment_id', 'observed_at', 'temp_c', 'windspeed_kmph', 'precip_mm'
        ]),
        ('road_features', [
            'road_segment_id', 'commercial', 'residential', 'transportation', 'schools',
            'eventsites', 'restaurant', 'shopping', 'office', 'supermarket',
            'num_off_street_parking', 'off_street_capa'
        ])
),
split_lines AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)[2:] AS fields
    FROM source_lines JOIN layouts USING (feed)
    WHERE line_no <> 1
),
quoted AS (
    SELECT line_id, file_id, feed, unnest(names) AS column_name, unnest(fields) AS field
    FROM split_lines
    WHERE len(fields) = len(names)
),
texts AS (
    SELECT *, nullif(nullif(if(field LIKE '"%"', field[2:-2], field), ''), 'null') AS text
    FROM quoted
),
fits AS (
    SELECT
        *,
        text SIMILAR TO '[+-]?\d+' AND try_cast(text AS INTEGER) IS NOT NULL AS is_int,
        text SIMILAR TO '[+-]?\d+' AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
        text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN' AS is_double,
        text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            AND coalesce(year(try_cast(text AS TIMESTAMP)) > 0, false) AS is_timestamp
    FROM texts
)
SELECT
    *,
    text IS NULL OR CASE
        WHEN column_name = 'road_segment_id' THEN is_bigint
        WHEN column_name = 'observed_at' THEN is_timestamp
        WHEN column_name IN ('max_capacity', 'occupied', 'available') THEN is_int
        ELSE is_double
    END AS fits_schema
FROM fits
