-- The checked requests in a relation named asked, answered from one named profile. Each request
-- ranks the whole network on its own.
WITH scores AS (
    SELECT *, road_segment_id AS segment, floor(score * 10000 + 0.5) / 10000 AS shown
    FROM (${week_scores})
),
alternatives AS (
    SELECT
        request_id,
        min_by(
            {'road_segment_id': segment::VARCHAR, 'occupancy_probability': shown},
            (score, segment),
            10
        ) AS ranking
    FROM asked JOIN scores USING (hour, day_of_week)
    WHERE segment <> segment_number AND search_depth IS NOT NULL
    GROUP BY request_id
)
SELECT
    request_id,
    CASE
        WHEN problem IS NOT NULL THEN 'invalid_request'
        WHEN target.segment IS NULL THEN 'unknown_segment'
        ELSE 'ok'
    END AS status,
    asked.road_segment_id,
    requested_time,
    driver_profile,
    if(status = 'ok', target.shown, NULL) AS occupancy_probability,
    if(status = 'ok' AND search_depth IS NOT NULL, coalesce(ranking, [])[:search_depth], NULL)
        AS top_alternatives
FROM asked
LEFT JOIN alternatives USING (request_id)
LEFT JOIN scores AS target
    ON target.segment = segment_number
    AND target.hour = asked.hour AND target.day_of_week = asked.day_of_week
