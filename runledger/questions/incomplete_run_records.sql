SELECT run_id, end_time IS NOT NULL AS has_end_time, user_id IS NOT NULL AS has_user
FROM training_run WHERE status = 'Completed' AND NOT (has_end_time AND has_user)
