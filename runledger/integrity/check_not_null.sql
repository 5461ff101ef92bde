WITH required (table_name, key, defaulted, others) AS (
    VALUES
        ('users', ['user_id'], ['user_id', 'created_at'],
         ['password_hash', 'role', 'email', 'first_name']),
        ('model', ['model_id'], ['model_id', 'is_public', 'created_at'],
         ['model_name', 'description', 'problem_type', 'license_type', 'category']),
        ('model_version', ['model_id', 'version_no'], ['created_at'],
         ['algorithm', 'status', 'description']),
        ('training_run', ['run_id'], ['run_id', 'created_at'],
         ['status', 'start_time', 'model_id', 'version_no']),
        ('hyperparameter', ['run_id', 'parameter_name'], [], ['data_type', 'value']),
        ('evaluation_metric', ['run_id', 'snapshot_id'], ['recorded_at'],
         ['recall', 'accuracy', 'validation_loss', 'precision_score', 'f1_score']),
        ('dataset_used', ['run_id', 'dataset_id', 'version_no'], [], ['split_type']),
        ('model_artifact', ['artifact_id'], ['artifact_id', 'uploaded_at'],
         ['file_size', 'file_path']),
        ('deployment', ['deployment_id'], ['deployment_id', 'deployed_at'],
         ['status', 'server_info', 'environment', 'model_id', 'version_number'])
), writes AS (
    SELECT DISTINCT table_name, write_id, write_kind, try_cast(payload AS JSON) AS fields
    FROM registry_write WHERE write_kind IN ('insert', 'update')
)
SELECT table_name, rule, write_id,
       CASE WHEN json_type(fields, rule) = 'NULL' THEN 'null'
            WHEN json_exists(fields, rule) THEN NULL
            WHEN if(write_kind = 'insert', rule NOT IN defaulted, rule IN key) THEN 'omitted'
       END AS reason
FROM writes JOIN required USING (table_name),
     unnest(list_distinct(key || defaulted || others)) AS listed (rule)
WHERE json_type(fields) = 'OBJECT' AND reason IS NOT NULL
