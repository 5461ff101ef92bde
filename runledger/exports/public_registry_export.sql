WITH models AS (SELECT * FROM model WHERE is_public),
datasets AS (SELECT * FROM dataset_version WHERE is_public),
versions AS (SELECT * FROM model_version SEMI JOIN models USING (model_id)),
runs AS (SELECT * FROM training_run SEMI JOIN versions USING (model_id, version_no)),
counts (table_name, kept_rows, stored_rows, null_values) AS (
  SELECT 'model', count(*), (SELECT count(*) FROM model), 0 FROM models
  UNION ALL SELECT 'dataset_version', count(*), (SELECT count(*) FROM dataset_version), 0 FROM datasets
  UNION ALL SELECT 'model_version', count(*), (SELECT count(*) FROM model_version), 0 FROM versions
  UNION ALL SELECT 'training_run', count(*), (SELECT count(*) FROM training_run), 2 * count(*) - count(end_time) FROM runs
  UNION ALL SELECT 'hyperparameter', count(*), (SELECT count(*) FROM hyperparameter), 0
    FROM hyperparameter SEMI JOIN runs USING (run_id)
  UNION ALL SELECT 'evaluation_metric', count(*), (SELECT count(*) FROM evaluation_metric), 0
    FROM evaluation_metric SEMI JOIN runs USING (run_id)
  UNION ALL SELECT 'model_artifact', count(*), (SELECT count(*) FROM model_artifact), count(*)
    FROM model_artifact SEMI JOIN runs USING (run_id)
  UNION ALL SELECT 'dataset_used', count(*), (SELECT count(*) FROM dataset_used), 0
    FROM dataset_used SEMI JOIN runs USING (run_id) SEMI JOIN datasets USING (dataset_id, version_no))
SELECT table_name, kept_rows, stored_rows - kept_rows AS withheld_rows, null_values FROM counts
