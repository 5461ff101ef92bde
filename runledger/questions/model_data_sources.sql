SELECT DISTINCT model_id, source
FROM dataset_version JOIN dataset_used USING (dataset_id, version_no)
JOIN training_run USING (run_id)
