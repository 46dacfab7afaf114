-- Forecasts from the history before May 2025, beside the counts of the requested hour.
-- uses: checked_requests, labelled_rows
WITH history AS (
    SELECT
        road_segment_id AS segment_number, hour, day_of_week, sum(is_occupied) / count(*) AS ratio
    FROM labelled_rows
    WHERE observed_at < '2025-05-01'
    GROUP BY ALL
)
SELECT
    request_id,
    segment_number AS road_segment_id,
    coalesce(ratio, 0.5) AS forecast,
    count(*) AS observations,
    avg((available = 0)::INTEGER) AS full_share
FROM checked_requests
LEFT JOIN history USING (segment_number, hour, day_of_week)
JOIN valid_observations AS outcome
    ON outcome.road_segment_id = segment_number
    AND date_trunc('hour', observed_at) = date_trunc('hour', wall_time)
WHERE problem IS NULL
    AND wall_time >= '2025-05-01'
    AND segment_number IN (SELECT segment_number FROM history)
GROUP BY request_id, segment_number, ratio
