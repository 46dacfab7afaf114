-- The segments with a training row.
-- uses: occupancy_profile
SELECT
    road_segment_id,
    count(DISTINCT (hour, day_of_week)) AS cells,
    count(*) FILTER (row_count = 1) AS single_row_cells,
    count(*) AS training_rows,
    max(observed_at) AS last_observed_at
FROM labelled_rows JOIN occupancy_profile USING (road_segment_id, hour, day_of_week)
WHERE split_name = 'train'
GROUP BY road_segment_id
