-- The typed fields of every request.
-- uses: checked_requests
SELECT
    request_id, segment_number, wall_time, hour, day_of_week, month,
    driver_profile, search_depth, problem
FROM checked_requests
