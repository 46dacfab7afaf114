-- All rows of both sides with their label and features.
-- uses: occupancy_profile
SELECT
    road_segment_id, observed_at, is_occupied,
    coalesce(historical_occupancy_ratio, 0.5) AS historical_occupancy_ratio,
    hour, day_of_week, month, temp_c, windspeed_kmph, precip_mm,
    commercial, residential, transportation, schools, eventsites, restaurant, shopping, office,
    supermarket, num_off_street_parking, off_street_capa,
    row_count IS NULL AS is_fallback,
    split_name
FROM labelled_rows LEFT JOIN occupancy_profile USING (road_segment_id, hour, day_of_week)
