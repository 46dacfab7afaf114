-- Every segment of a relation named profile in all 168 hours of the week.
SELECT
    hour::INTEGER AS hour,
    day_of_week::INTEGER AS day_of_week,
    road_segment_id,
    coalesce(historical_occupancy_ratio, 0.5) AS score,
    historical_occupancy_ratio IS NULL AS is_fallback
FROM (
    FROM (SELECT DISTINCT road_segment_id FROM profile),
        range(24) AS h (hour), range(1, 8) AS d (day_of_week)
)
LEFT JOIN profile USING (road_segment_id, hour, day_of_week)
