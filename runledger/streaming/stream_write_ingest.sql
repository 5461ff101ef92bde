SELECT DISTINCT write_id, table_name, write_kind, sent_at,
       if(json_type(try_cast(payload AS JSON)) = 'OBJECT' AND CASE
           WHEN write_kind IN ('insert', 'update') THEN table_name IN (
               'users', 'model', 'model_version', 'training_run', 'hyperparameter',
               'evaluation_metric', 'dataset_used', 'model_artifact', 'deployment')
           WHEN write_kind = 'delete' THEN table_name IN (
               'users', 'model', 'dataset', 'training_run', 'model_artifact', 'deployment')
       END, table_name, 'dead_letter') AS destination,
       received_at > sent_at + INTERVAL 10 MINUTE AS is_late
FROM registry_write
