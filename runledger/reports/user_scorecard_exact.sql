SELECT user_id, concat_ws(' ', first_name, middle_name) || ' ' || last_name AS full_name, role,
       email,
       (SELECT count(*) FROM training_run WHERE user_id = u.user_id) AS runs_triggered,
       (SELECT count(*) FROM user_link
        WHERE user_id = u.user_id AND object_type = 'model' AND role = 'Owner') AS models_owned,
       (SELECT count(*) FROM user_link
        WHERE user_id = u.user_id AND object_type = 'dataset') AS datasets_contributed,
       artifacts AS artifacts_uploaded,
       (sign(bytes) * ((abs(bytes) * 1000 + (1 << 29)) // (1 << 30)))::DECIMAL(34, 0) * 0.001
           AS total_storage_gb,
       (SELECT count(*) FROM user_link JOIN deployment ON deployment_id = object_id
        WHERE user_id = u.user_id AND object_type = 'deployment') AS deployments_involved
FROM users u, LATERAL (
    SELECT count(*) AS artifacts, coalesce(sum(file_size), 0) AS bytes
    FROM model_artifact WHERE user_id = u.user_id
)
