SELECT environment, deployed_at, deployment_id, model_id, status
FROM deployment ORDER BY environment, deployed_at DESC, deployment_id
