-- The ratio's AUC, by the Mann-Whitney rank sum, and Brier score on each segment's test rows.
-- uses: encode_holdout
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM encode_holdout
    WINDOW by_score AS (PARTITION BY road_segment_id ORDER BY historical_occupancy_ratio)
)
SELECT
    road_segment_id,
    count(*) AS test_rows,
    count(*) FILTER (is_occupied = 1) AS full_rows,
    count(*) FILTER (is_fallback) AS fallback_rows,
    (sum(midrank * is_occupied) - sum(is_occupied) * (sum(is_occupied) + 1) / 2)
        / nullif(sum(is_occupied) * sum(1 - is_occupied), 0) AS auc,
    avg((historical_occupancy_ratio - is_occupied) ** 2) AS brier
FROM ranked
GROUP BY road_segment_id
