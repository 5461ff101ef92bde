SELECT 'model_version' AS table_name, 'model_id' AS rule, model_id || '|' || version_no AS row_key
FROM model_version ANTI JOIN model USING (model_id)
UNION ALL
SELECT 'training_run', 'user_id', run_id
FROM training_run ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL
SELECT 'training_run', 'model_id,version_no', run_id
FROM training_run ANTI JOIN model_version USING (model_id, version_no)
UNION ALL
SELECT 'hyperparameter', 'run_id', run_id || '|' || parameter_name
FROM hyperparameter ANTI JOIN training_run USING (run_id)
UNION ALL
SELECT 'evaluation_metric', 'run_id', run_id || '|' || snapshot_id
FROM evaluation_metric ANTI JOIN training_run USING (run_id)
UNION ALL
SELECT 'dataset_used', 'run_id', concat_ws('|', run_id, dataset_id, version_no)
FROM dataset_used ANTI JOIN training_run USING (run_id)
UNION ALL
SELECT 'dataset_used', 'dataset_id,version_no', concat_ws('|', run_id, dataset_id, version_no)
FROM dataset_used ANTI JOIN dataset_version USING (dataset_id, version_no)
UNION ALL
SELECT 'model_artifact', 'user_id', artifact_id
FROM model_artifact ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL
SELECT 'model_artifact', 'run_id', artifact_id
FROM model_artifact ANTI JOIN training_run USING (run_id) WHERE run_id IS NOT NULL
UNION ALL
SELECT 'deployment', 'model_id,version_number', deployment_id
FROM deployment d ANTI JOIN model_version v
    ON v.model_id = d.model_id AND version_no = version_number
UNION ALL
SELECT 'deployment', 'compared_with', deployment_id
FROM deployment WHERE compared_with NOT IN (SELECT deployment_id FROM deployment)
UNION ALL
SELECT 'user_link', 'user_id', concat_ws('|', user_id, object_type, object_id)
FROM user_link ANTI JOIN users USING (user_id)
UNION ALL
SELECT 'user_link', 'object_id', concat_ws('|', user_id, object_type, object_id)
FROM user_link ANTI JOIN (
    SELECT 'model' AS object_type, model_id AS object_id FROM model
    UNION SELECT 'dataset', dataset_id FROM dataset_version
    UNION SELECT 'deployment', deployment_id FROM deployment
) USING (object_type, object_id)
