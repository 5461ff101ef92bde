WITH writes AS (
    SELECT DISTINCT table_name, write_id, try_cast(payload AS JSON) AS f
    FROM registry_write WHERE write_kind = 'insert'
), claimed AS (
    SELECT table_name, write_id, CASE table_name
        WHEN 'users' THEN [f ->> 'user_id']
        WHEN 'model' THEN [f ->> 'model_id']
        WHEN 'model_version' THEN [f ->> 'model_id', f ->> 'version_no']
        WHEN 'training_run' THEN [f ->> 'run_id']
        WHEN 'hyperparameter' THEN [f ->> 'run_id', f ->> 'parameter_name']
        WHEN 'evaluation_metric' THEN [
            f ->> 'run_id',
            try_cast(regexp_extract(f ->> 'snapshot_id', '^ *[+-]?\d+ *$') AS BIGINT)::VARCHAR
        ]
        WHEN 'dataset_used' THEN [f ->> 'run_id', f ->> 'dataset_id', f ->> 'version_no']
        WHEN 'model_artifact' THEN [f ->> 'artifact_id']
        WHEN 'deployment' THEN [f ->> 'deployment_id']
    END AS key
    FROM writes WHERE json_type(f) = 'OBJECT'
), held (table_name, key) AS (
    SELECT 'users', [user_id] FROM users
    UNION ALL SELECT 'model', [model_id] FROM model
    UNION ALL SELECT 'model_version', [model_id, version_no] FROM model_version
    UNION ALL SELECT 'training_run', [run_id] FROM training_run
    UNION ALL SELECT 'hyperparameter', [run_id, parameter_name] FROM hyperparameter
    UNION ALL SELECT 'evaluation_metric', [run_id, snapshot_id::VARCHAR] FROM evaluation_metric
    UNION ALL SELECT 'dataset_used', [run_id, dataset_id, version_no] FROM dataset_used
    UNION ALL SELECT 'model_artifact', [artifact_id] FROM model_artifact
    UNION ALL SELECT 'deployment', [deployment_id] FROM deployment
)
SELECT table_name, array_to_string(key, '|') AS row_key, held.key IS NOT NULL AS stored,
       count(*) AS inserts, min(write_id) AS first_write_id
FROM claimed LEFT JOIN held USING (table_name, key)
WHERE list_count(key) = len(key)
GROUP BY table_name, key, stored
HAVING stored OR inserts > 1
