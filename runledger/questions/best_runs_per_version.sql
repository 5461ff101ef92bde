SELECT model_id, version_no, run_id, arg_max(f1_score, snapshot_id) AS final_f1
FROM training_run JOIN evaluation_metric USING (run_id)
WHERE status = 'Completed'
GROUP BY model_id, version_no, run_id
QUALIFY rank() OVER (PARTITION BY model_id, version_no ORDER BY final_f1 DESC) = 1
