SELECT model_id, environment, deployment_id, version_number, status, deployed_at,
       count(*) OVER (PARTITION BY model_id, environment) AS rollouts
FROM deployment
QUALIFY row_number() OVER (
    PARTITION BY model_id, environment ORDER BY deployed_at DESC, deployment_id
) = 1
