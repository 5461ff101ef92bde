SELECT run_id, snapshot_id, precision_score, recall FROM evaluation_metric
WHERE precision_score >= 0.8 AND precision_score <= 1 AND recall >= 0 AND recall < 0.8
