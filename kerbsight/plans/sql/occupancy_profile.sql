-- The share of full training rows per segment, hour and weekday.
-- uses: labelled_rows
SELECT
    road_segment_id,
    hour,
    day_of_week,
    count(*) AS row_count,
    sum(is_occupied)::BIGINT AS full_rows,
    full_rows / row_count AS historical_occupancy_ratio
FROM labelled_rows
WHERE split_name = 'train'
GROUP BY road_segment_id, hour, day_of_week
