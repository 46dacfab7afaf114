-- Test rows by tenth of the ratio.
-- uses: encode_holdout
SELECT
    least(floor(historical_occupancy_ratio * 10), 9)::INTEGER AS bin_no,
    is_fallback,
    count(*) AS test_rows,
    count(*) FILTER (is_occupied = 1) AS full_rows,
    avg(historical_occupancy_ratio) AS mean_score,
    avg(is_occupied) AS full_share
FROM encode_holdout
GROUP BY ALL
