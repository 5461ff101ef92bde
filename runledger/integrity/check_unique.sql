SELECT 'users' AS table_name, 'email' AS rule, user_id AS row_key,
       count(*) OVER (PARTITION BY email) AS holders
FROM users QUALIFY holders > 1
UNION ALL
SELECT 'model_artifact', 'file_path', artifact_id, count(*) OVER (PARTITION BY file_path) AS holders
FROM model_artifact QUALIFY holders > 1
