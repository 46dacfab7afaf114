-- Each request with the last run published by the time it was received.
-- uses: published_runs
SELECT
    request_id,
    received_at,
    run_id IS NOT NULL AS model_ready,
    run_id,
    trained_at,
    (epoch_us(received_at) - epoch_us(trained_at)) // 1000000 AS model_age_seconds
FROM requests ASOF LEFT JOIN published_runs ON received_at >= trained_at
