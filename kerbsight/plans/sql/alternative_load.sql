-- How often each segment is listed, and its busiest clock hour.
-- uses: recommend_profile
WITH listings AS (
    SELECT
        date_trunc('hour', wall_time) AS clock_hour,
        unnest(top_alternatives).road_segment_id::BIGINT AS road_segment_id,
        generate_subscripts(top_alternatives, 1) AS place
    FROM recommend_profile JOIN checked_requests USING (request_id)
),
hourly AS (
    SELECT road_segment_id, clock_hour, count(*) AS listed, count(*) FILTER (place = 1) AS led
    FROM listings
    GROUP BY ALL
)
SELECT
    road_segment_id,
    sum(listed)::BIGINT AS times_listed,
    sum(led)::BIGINT AS times_first,
    first(clock_hour ORDER BY listed DESC, clock_hour) AS peak_hour,
    max(listed) AS peak_listings
FROM hourly
GROUP BY road_segment_id
