SELECT run_id, status, start_time, user_id, model_id, version_no
FROM training_run WHERE status = 'Pending' OR status = 'Running'
