-- Every combination of a count, a road row of its segment and a reading of its moment.
-- uses: valid_observations, valid_roads, valid_weather
SELECT *
FROM valid_observations
JOIN valid_roads USING (road_segment_id)
JOIN valid_weather USING (road_segment_id, observed_at)
