SELECT run_id, status, coalesce(end_time, max(recorded_at), start_time) AS last_active_at
FROM training_run LEFT JOIN evaluation_metric USING (run_id)
GROUP BY run_id, status, start_time, end_time
