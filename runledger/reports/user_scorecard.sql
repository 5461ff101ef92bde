WITH counted AS (
    SELECT u.*,
           (SELECT count(*) FROM training_run WHERE user_id = u.user_id) AS runs,
           (SELECT count(*) FROM model_artifact WHERE user_id = u.user_id) AS artifacts,
           (SELECT coalesce(sum(file_size), 0) FROM model_artifact WHERE user_id = u.user_id)
               AS size,
           links.*
    FROM users u, LATERAL (
        SELECT count(*) FILTER (object_type = 'model') AS models,
               count(*) FILTER (object_type = 'model' AND l.role = 'Owner') AS owned,
               count(*) FILTER (object_type = 'dataset') AS datasets,
               count(*) FILTER (object_type = 'deployment') AS deployments,
               count(deployment_id) FILTER (object_type = 'deployment') AS known_deployments
        FROM user_link l LEFT JOIN deployment ON deployment_id = object_id
        WHERE l.user_id = u.user_id
    ) links
), fanned_out AS (
    SELECT *, size * greatest(runs, 1) * greatest(models, 1) * greatest(datasets, 1)
                   * greatest(deployments, 1) AS bytes
    FROM counted
)
SELECT concat_ws(' ', first_name, middle_name) || ' ' || last_name AS full_name, role, email,
       runs AS runs_triggered, owned AS models_owned, datasets AS datasets_contributed,
       artifacts AS artifacts_uploaded,
       (sign(bytes) * ((abs(bytes) * 1000 + (1 << 29)) // (1 << 30)))::DECIMAL(34, 0) * 0.001
           AS total_storage_gb,
       known_deployments AS deployments_involved
FROM fanned_out
