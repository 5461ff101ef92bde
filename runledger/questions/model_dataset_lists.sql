SELECT model_id, array_to_string(list_sort(list(DISTINCT dataset_name)), ' | ') AS datasets_used
FROM (FROM training_run WHERE status = 'Completed')
JOIN dataset_used USING (run_id)
JOIN dataset_version USING (dataset_id)
GROUP BY model_id
