SELECT run_id, model_id, arg_max(f1_score, snapshot_id) AS final_f1,
       rank() OVER (ORDER BY final_f1 DESC) AS overall_rank
FROM training_run JOIN evaluation_metric USING (run_id)
WHERE status = 'Completed'
GROUP BY run_id, model_id
