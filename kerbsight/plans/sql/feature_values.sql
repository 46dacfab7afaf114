-- One row per training row and feature.
-- uses: encode_train
SELECT
    unnest([
        'historical_occupancy_ratio', 'hour', 'day_of_week', 'month', 'temp_c', 'windspeed_kmph',
        'precip_mm', 'commercial', 'residential', 'transportation', 'schools', 'eventsites',
        'restaurant', 'shopping', 'office', 'supermarket',
        'num_off_street_parking', 'off_street_capa'
    ]) AS feature,
    unnest(range(1, 19))::INTEGER AS feature_position,
    unnest(list_value(*COLUMNS(* EXCLUDE (road_segment_id, observed_at, is_occupied)))) AS value,
    is_occupied
FROM encode_train
