SELECT run_id, round(arg_max(f1_score, snapshot_id) * 100, 1)::DECIMAL(5, 1) AS final_f1_pct,
       round(arg_max(accuracy, snapshot_id) * 100, 1)::DECIMAL(5, 1) AS final_accuracy_pct
FROM training_run JOIN evaluation_metric USING (run_id)
WHERE status = 'Completed'
GROUP BY run_id
