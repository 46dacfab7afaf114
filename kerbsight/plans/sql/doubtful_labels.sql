-- Per segment, the valid counts that contradict themselves.
-- uses: valid_observations
SELECT
    road_segment_id,
    count(*) AS observations,
    count(*) FILTER (occupied::BIGINT + available <> max_capacity) AS not_adding_up,
    count(*) FILTER (available = 0) AS full_rows,
    count(*) FILTER (available = 0 AND max_capacity = 0) AS full_but_closed,
    count(*) FILTER (available = 0 AND occupied < max_capacity) AS full_but_not_taken
FROM valid_observations
GROUP BY road_segment_id
