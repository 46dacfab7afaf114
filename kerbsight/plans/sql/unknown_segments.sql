-- The spellings of valid requests' targets that are not known.
-- uses: checked_requests, occupancy_profile
SELECT
    road_segment_id,
    count(*) AS request_count,
    max(received_at) AS last_received_at,
    CASE
        WHEN segment_number IS NULL THEN 'not_a_number'
        WHEN segment_number NOT IN (SELECT road_segment_id FROM valid_observations)
            THEN 'no_observation'
        WHEN segment_number NOT IN (SELECT road_segment_id FROM valid_roads) THEN 'no_road_row'
        WHEN segment_number NOT IN (SELECT road_segment_id FROM training_table) THEN 'no_weather'
        ELSE 'only_test_rows'
    END AS cause
FROM checked_requests
ANTI JOIN occupancy_profile AS known ON known.road_segment_id = segment_number
WHERE problem IS NULL
GROUP BY road_segment_id, segment_number
