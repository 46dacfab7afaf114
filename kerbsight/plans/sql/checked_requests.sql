-- Every request with its typed fields and its problem.
SELECT
    * REPLACE (coalesce(driver_profile, 'inactive') AS driver_profile),
    try_cast(regexp_extract(road_segment_id, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT)
        AS segment_number,
    CASE
        WHEN requested_time NOT LIKE '0000%' AND requested_time SIMILAR TO
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?'
        THEN try_cast(requested_time[:10] AS DATE) + coalesce(
            try_cast(regexp_extract(requested_time[12:], '^[0-9:.]+') AS TIME), TIME '00:00'
        )
    END AS wall_time,
    hour(wall_time)::INTEGER AS hour,
    dayofweek(wall_time)::INTEGER + 1 AS day_of_week,
    month(wall_time)::INTEGER AS month,
    CASE driver_profile WHEN 'active' THEN 10 WHEN 'standard' THEN 5 END AS search_depth,
    CASE
        WHEN road_segment_id IS NULL THEN 'missing_segment'
        WHEN wall_time IS NULL THEN 'bad_time'
        WHEN driver_profile NOT IN ('active', 'standard', 'inactive') THEN 'bad_profile'
    END AS problem
FROM requests
