-- The split training table with calendar features and label.
-- uses: split_hash
SELECT
    *,
    hour(observed_at)::INTEGER AS hour,
    dayofweek(observed_at)::INTEGER + 1 AS day_of_week,
    month(observed_at)::INTEGER AS month,
    (available = 0)::INTEGER AS is_occupied
FROM split_hash
