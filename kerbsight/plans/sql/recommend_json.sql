-- Every distinct message answered from the occupancy profile.
-- uses: parse_request_bodies, occupancy_profile
WITH requests AS (SELECT message_id AS request_id, * FROM body_fields),
asked AS (${checked_requests}),
profile AS (FROM occupancy_profile)
SELECT
    message_id,
    CASE status WHEN 'ok' THEN 200 WHEN 'unknown_segment' THEN 404 ELSE 422 END AS status_code,
    parsed.road_segment_id,
    parsed.requested_time,
    parsed.driver_profile,
    occupancy_probability,
    top_alternatives
FROM parse_request_bodies AS parsed JOIN (${answers}) ON request_id = message_id
