-- Every distinct message, checked as a request.
-- uses: body_fields
WITH requests AS (FROM body_fields)
SELECT
    message_id, received_at, road_segment_id, requested_time,
    if(body_problem IS NULL, driver_profile, NULL) AS driver_profile,
    coalesce(body_problem, problem) AS problem
FROM (${checked_requests})
