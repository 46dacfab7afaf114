-- The ten lowest scores of each hour of the week.
-- uses: occupancy_profile
WITH profile AS (FROM occupancy_profile)
SELECT
    hour,
    day_of_week,
    (row_number() OVER (PARTITION BY hour, day_of_week ORDER BY score, road_segment_id))::INTEGER
        AS rank_no,
    road_segment_id,
    score AS historical_occupancy_ratio,
    is_fallback
FROM (${week_scores})
QUALIFY rank_no <= 10
