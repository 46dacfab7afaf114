-- The run that takes over at each moment of publication.
SELECT finished_at AS trained_at, max(run_id) AS run_id
FROM training_runs
WHERE outcome = 'published' AND finished_at IS NOT NULL
GROUP BY finished_at
