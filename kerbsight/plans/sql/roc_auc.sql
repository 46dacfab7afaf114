-- The ratio's AUC on each side, by the Mann-Whitney rank sum.
-- uses: encoded_rows
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM encoded_rows
    WINDOW by_score AS (PARTITION BY split_name ORDER BY historical_occupancy_ratio)
)
SELECT
    split_name,
    count(is_occupied) AS row_count,
    count(*) FILTER (is_occupied = 1) AS full_rows,
    (sum(midrank * is_occupied) - sum(is_occupied) * (sum(is_occupied) + 1) / 2)
        / nullif(sum(is_occupied) * sum(1 - is_occupied), 0) AS auc
FROM unnest(['train', 'test']) AS sides (split_name) LEFT JOIN ranked USING (split_name)
GROUP BY split_name
