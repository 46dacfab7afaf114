-- Answered requests per hour of the week, by the number of rows behind their target's cell.
-- uses: checked_requests, occupancy_profile
WITH answered AS (
    SELECT segment_number AS road_segment_id, hour, day_of_week
    FROM checked_requests
    WHERE problem IS NULL AND segment_number IN (SELECT road_segment_id FROM occupancy_profile)
)
SELECT
    day_of_week,
    hour,
    count(*) AS ok_requests,
    count(*) FILTER (row_count IS NULL) AS fallback_requests,
    count(*) FILTER (row_count = 1) AS single_row_requests,
    fallback_requests / ok_requests AS fallback_share
FROM answered LEFT JOIN occupancy_profile USING (road_segment_id, hour, day_of_week)
GROUP BY day_of_week, hour
