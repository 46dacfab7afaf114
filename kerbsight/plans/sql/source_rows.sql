-- The raw rows of all three sources, with their values as a list of (name, text) cells.
SELECT
    'groundtruth' AS source_name, row_no, road_segment_id, observed_at,
    list_zip(['road_segment_id', 'observed_at', 'max_capacity', 'occupied', 'available'],
        list_value(UNPACK(COLUMNS(* EXCLUDE (row_no))::VARCHAR))) AS cells,
    if(least(occupied, available) < 0 OR greatest(occupied, available) > max_capacity,
        'count_out_of_range', NULL) AS range_problem
FROM groundtruth
UNION ALL
SELECT
    'road_features', row_no, road_segment_id, NULL,
    list_zip(
        [
            'road_segment_id', 'commercial', 'residential', 'transportation', 'schools',
            'eventsites', 'restaurant', 'shopping', 'office', 'supermarket',
            'num_off_street_parking', 'off_street_capa'
        ],
        list_value(UNPACK(regexp_replace(COLUMNS(* EXCLUDE (row_no))::VARCHAR, '^-0.0$', '0.0')))),
    NULL
FROM road_features
UNION ALL
SELECT
    'weather_features', row_no, road_segment_id, observed_at,
    list_zip(['road_segment_id', 'observed_at', 'temp_c', 'windspeed_kmph', 'precip_mm'],
        list_value(UNPACK(regexp_replace(COLUMNS(* EXCLUDE (row_no))::VARCHAR, '^-0.0$', '0.0')))),
    if(temp_c <= -20 OR temp_c >= 50, 'temperature_out_of_range', NULL)
FROM weather_features
