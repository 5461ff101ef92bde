SELECT dataset_id, count(DISTINCT run_id) AS runs, count(DISTINCT model_id) AS models,
       count(DISTINCT user_id) AS users
FROM dataset_used JOIN training_run USING (run_id) GROUP BY dataset_id
