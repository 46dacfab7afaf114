-- Per segment, what becomes of its valid counts in the merge.
-- uses: valid_observations, valid_roads, valid_weather
WITH partners AS (
    SELECT
        road_segment_id,
        (SELECT count(*) FROM valid_roads r WHERE r.road_segment_id = o.road_segment_id) AS roads,
        (
            SELECT count(*) FROM valid_weather w
            WHERE w.road_segment_id = o.road_segment_id AND w.observed_at = o.observed_at
        ) AS readings
    FROM valid_observations o
)
SELECT
    road_segment_id,
    count(*) AS observations,
    count(*) FILTER (roads = 0) AS lost_no_road,
    count(*) FILTER (roads > 0 AND readings = 0) AS lost_no_weather,
    count(*) FILTER (roads * readings > 0) AS kept,
    count(*) FILTER (roads * readings > 1) AS multiplied,
    sum(roads * readings)::BIGINT AS output_rows
FROM partners
GROUP BY road_segment_id
