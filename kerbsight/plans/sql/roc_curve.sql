-- Hits and false alarms among the test rows at each distinct ratio.
-- uses: encode_holdout
WITH points AS (
    SELECT DISTINCT
        dense_rank() OVER from_top AS point_no,
        historical_occupancy_ratio AS threshold,
        (sum(is_occupied) OVER from_top)::BIGINT AS true_positives,
        (sum(1 - is_occupied) OVER from_top)::BIGINT AS false_positives
    FROM encode_holdout
    WINDOW from_top AS (ORDER BY historical_occupancy_ratio DESC)
)
SELECT
    *,
    true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_rate
FROM points
