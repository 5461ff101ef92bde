SELECT 'training_run' AS table_name, 'end_time' AS rule, run_id AS row_key
FROM training_run WHERE end_time < start_time
UNION ALL
SELECT 'deployment', 'retired_at', deployment_id FROM deployment WHERE retired_at < deployed_at
UNION ALL
SELECT 'deployment', 'compared_with', deployment_id FROM deployment
WHERE compared_with = deployment_id
