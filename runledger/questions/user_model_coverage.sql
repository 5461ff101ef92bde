SELECT user_id, count(DISTINCT model_id) AS models_run,
       count(DISTINCT model_id) FILTER (status = 'Completed') AS models_completed
FROM training_run WHERE user_id IS NOT NULL GROUP BY user_id
