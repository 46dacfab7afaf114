-- Counts without a reading at their moment, and those with one at most a minute away.
-- uses: valid_observations, valid_weather
SELECT
    road_segment_id,
    count(*) AS without_weather,
    count(*) FILTER (
        EXISTS (
            FROM valid_weather w
            WHERE w.road_segment_id = o.road_segment_id
                AND abs(epoch_us(w.observed_at) - epoch_us(o.observed_at)) <= 60000000
        )
    ) AS near_misses
FROM valid_observations o ANTI JOIN valid_weather USING (road_segment_id, observed_at)
GROUP BY road_segment_id
