-- Each known segment's latest reading and greatest road row.
-- uses: occupancy_profile
WITH readings AS (
    SELECT DISTINCT ON (road_segment_id) * FROM valid_weather ORDER BY ALL DESC
),
roads AS (
    SELECT DISTINCT ON (road_segment_id) * FROM valid_roads ORDER BY ALL DESC
)
SELECT * RENAME (observed_at AS weather_at)
FROM readings JOIN roads USING (road_segment_id)
WHERE road_segment_id IN (SELECT road_segment_id FROM occupancy_profile)
