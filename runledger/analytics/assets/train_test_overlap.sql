SELECT model_id, r.version_no AS model_version, dataset_id, u.version_no,
       count(*) FILTER (split_type IN ('Train', 'Full')) AS training_runs,
       count(*) FILTER (split_type = 'Test') AS testing_runs
FROM dataset_used u JOIN training_run r USING (run_id)
WHERE status = 'Completed'
GROUP BY ALL
HAVING least(training_runs, testing_runs) > 0
