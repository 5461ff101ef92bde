SELECT run_id, status, start_time, end_time
FROM training_run ORDER BY end_time - start_time DESC NULLS LAST, run_id
