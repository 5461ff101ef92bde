SELECT model_id, model_name, count(*) OVER (PARTITION BY model_id) AS snapshots,
       version_no AS best_version, run_id, snapshot_id, f1_score AS best_f1,
       accuracy AS best_accuracy
FROM training_run JOIN model USING (model_id) JOIN evaluation_metric USING (run_id)
WHERE status = 'Completed'
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1_score DESC, run_id, snapshot_id) = 1
