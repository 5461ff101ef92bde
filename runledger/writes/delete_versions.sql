WITH requests AS (
  SELECT table_name, if(json_valid(payload), payload, NULL) AS fields FROM catalog_write WHERE write_kind = 'delete'),
versions AS (
  SELECT * FROM model_version v SEMI JOIN requests r ON r.table_name = 'model_version'
    AND v.model_id = (fields ->> '$.model_id') AND v.version_no = (fields ->> '$.version_no')),
data_versions AS (
  SELECT * FROM dataset_version v SEMI JOIN requests r ON r.table_name = 'dataset_version'
    AND v.dataset_id = (fields ->> '$.dataset_id') AND v.version_no = (fields ->> '$.version_no')),
runs AS (SELECT * FROM training_run SEMI JOIN versions USING (model_id, version_no)),
rollouts AS (
  SELECT * FROM deployment d SEMI JOIN versions v ON d.model_id = v.model_id AND d.version_number = v.version_no),
artifacts AS (SELECT * FROM model_artifact SEMI JOIN runs USING (run_id)),
deleted (table_name, row_key) AS (
  SELECT 'model_version', model_id || '|' || version_no FROM versions
  UNION SELECT 'dataset_version', dataset_id || '|' || version_no FROM data_versions
  UNION SELECT 'training_run', run_id FROM runs
  UNION SELECT 'deployment', deployment_id FROM rollouts
  UNION SELECT 'model_artifact', artifact_id FROM artifacts
  UNION SELECT 'files', artifact_id || '|' || unnest([t FOR t IN file_types IF t IS NOT NULL]) FROM artifacts
  UNION SELECT 'hyperparameter', run_id || '|' || parameter_name FROM hyperparameter SEMI JOIN runs USING (run_id)
  UNION SELECT 'evaluation_metric', run_id || '|' || snapshot_id FROM evaluation_metric SEMI JOIN runs USING (run_id)
  UNION SELECT 'dataset_used', concat_ws('|', run_id, dataset_id, version_no) FROM dataset_used
    WHERE run_id IN (SELECT run_id FROM runs)
       OR (dataset_id, version_no) IN (SELECT (dataset_id, version_no) FROM data_versions)
  UNION SELECT 'deploys', object_id || '|' || user_id FROM user_link
    WHERE object_type = 'deployment' AND object_id IN (SELECT deployment_id FROM rollouts))
SELECT *, 'deleted' AS action FROM deleted
UNION ALL
SELECT 'deployment', deployment_id, 'unlinked' FROM deployment ANTI JOIN rollouts USING (deployment_id)
WHERE compared_with IN (SELECT deployment_id FROM rollouts)
