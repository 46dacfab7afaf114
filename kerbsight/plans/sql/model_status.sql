-- The latest published run.
-- uses: published_runs
SELECT
    if(count(*) > 0, 'ok', 'not_ready') AS status,
    count(*) > 0 AS model_ready,
    max(trained_at) AS last_trained_at_utc,
    max_by(run_id, trained_at) AS run_id
FROM published_runs
