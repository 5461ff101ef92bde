SELECT run_id, snapshot_id, model_id, version_no, f1_score, validation_loss
FROM training_run JOIN evaluation_metric USING (run_id) WHERE status = 'Failed'
