SELECT 'users' AS table_name, count(*) AS row_count,
       2 * count(*) - count(middle_name) - count(last_name) AS null_values
FROM users
UNION ALL SELECT 'model', count(*), 0 FROM model
UNION ALL SELECT 'model_version', count(*), 0 FROM model_version
UNION ALL SELECT 'dataset', count(DISTINCT dataset_id), 0 FROM dataset_version
UNION ALL SELECT 'dataset_version', count(*), 0 FROM dataset_version
UNION ALL SELECT 'training_run', count(*), 2 * count(*) - count(end_time) - count(user_id)
          FROM training_run
UNION ALL SELECT 'hyperparameter', count(*), 0 FROM hyperparameter
UNION ALL SELECT 'evaluation_metric', count(*), 0 FROM evaluation_metric
UNION ALL SELECT 'dataset_used', count(*), 0 FROM dataset_used
UNION ALL SELECT 'model_artifact', count(*), 2 * count(*) - count(user_id) - count(run_id)
          FROM model_artifact
UNION ALL SELECT 'files', count(file_type), 0
          FROM (SELECT DISTINCT artifact_id, unnest(file_types) AS file_type FROM model_artifact)
UNION ALL SELECT 'deployment', count(*), 2 * count(*) - count(retired_at) - count(compared_with)
          FROM deployment
UNION ALL SELECT 'model_created', count(*), 0 FROM user_link WHERE object_type = 'model'
UNION ALL SELECT 'registers', count(*), 0 FROM user_link WHERE object_type = 'dataset'
UNION ALL SELECT 'deploys', count(*), 0 FROM user_link WHERE object_type = 'deployment'
