SELECT model_id, model_name, dataset_id, d.version_no, dataset_name, count(*) AS runs,
       min(start_time) AS first_trained_at
FROM dataset_version d
JOIN dataset_used USING (dataset_id, version_no)
JOIN training_run r USING (run_id)
JOIN model m USING (model_id)
WHERE r.status = 'Completed' AND split_type IN ('Train', 'Full') AND m.is_public AND NOT d.is_public
GROUP BY ALL
