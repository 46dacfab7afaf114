-- Summary statistics of each feature.
-- uses: feature_values
SELECT
    feature,
    feature_position,
    count(*) AS row_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    nullif(corr(value, is_occupied), 'NaN'::DOUBLE) AS label_correlation
FROM feature_values
GROUP BY ALL
