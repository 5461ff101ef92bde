SELECT user_id, email, users.role AS user_role, object_type, object_id,
       CASE object_type
           WHEN 'model' THEN (SELECT model_name FROM model WHERE model_id = object_id)
           WHEN 'dataset' THEN (
               SELECT arg_min(dataset_name, version_no) FROM dataset_version
               WHERE dataset_id = object_id)
           ELSE (
               SELECT model_name FROM deployment JOIN model USING (model_id)
               WHERE deployment_id = object_id)
       END AS object_name,
       user_link.role
FROM user_link JOIN users USING (user_id)
WHERE object_type IN ('model', 'dataset', 'deployment')
