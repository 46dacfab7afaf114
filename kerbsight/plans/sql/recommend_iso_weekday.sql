-- Every request answered with its weekday numbered from Monday.
-- uses: recommend_profile
WITH asked AS (SELECT * REPLACE (isodow(wall_time) AS day_of_week) FROM checked_requests),
profile AS (FROM occupancy_profile)
SELECT
    shifted.*,
    CASE WHEN shifted.status = 'ok' THEN
        shifted.occupancy_probability <> usual.occupancy_probability
        OR shifted.top_alternatives IS DISTINCT FROM usual.top_alternatives
    END AS differs
FROM (${answers}) AS shifted JOIN recommend_profile AS usual USING (request_id)
