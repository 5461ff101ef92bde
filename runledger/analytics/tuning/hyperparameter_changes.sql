WITH successions AS (
    SELECT model_id, run_id,
           lag(run_id) OVER (PARTITION BY model_id ORDER BY start_time, run_id) AS previous_run_id
    FROM training_run
    QUALIFY previous_run_id IS NOT NULL
), names AS (
    SELECT successions.*, parameter_name FROM successions JOIN hyperparameter USING (run_id)
    UNION
    SELECT s.*, parameter_name FROM successions s JOIN hyperparameter h
        ON h.run_id = previous_run_id
)
SELECT n.*,
       CASE WHEN was.value IS NULL THEN 'added' WHEN now.value IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was.value AS old_value, now.value AS new_value
FROM names n
LEFT JOIN hyperparameter was
    ON was.run_id = previous_run_id AND was.parameter_name = n.parameter_name
LEFT JOIN hyperparameter now ON now.run_id = n.run_id AND now.parameter_name = n.parameter_name
WHERE was.value IS DISTINCT FROM now.value OR was.data_type <> now.data_type
