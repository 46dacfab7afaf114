-- Per segment, its recent ratios against its earlier ones, averaged over the recent rows.
-- uses: labelled_rows
WITH earlier AS (
    SELECT road_segment_id, hour, day_of_week, avg(is_occupied) AS earlier_ratio
    FROM labelled_rows
    WHERE observed_at < '2025-05-01'
    GROUP BY ALL
),
recent AS (
    SELECT
        *, avg(is_occupied) OVER (PARTITION BY road_segment_id, hour, day_of_week) AS recent_ratio
    FROM labelled_rows
    WHERE observed_at >= '2025-05-01'
)
SELECT
    road_segment_id,
    count(DISTINCT (hour, day_of_week)) AS shared_cells,
    count(*) AS recent_rows,
    avg(earlier_ratio) AS expected_share,
    avg(recent_ratio) AS recent_share,
    avg(abs(recent_ratio - earlier_ratio)) AS mean_abs_change
FROM recent JOIN earlier USING (road_segment_id, hour, day_of_week)
GROUP BY road_segment_id
