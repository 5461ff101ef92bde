SELECT deployment_id, model_id, version_number, deployed_at
FROM deployment WHERE status = 'Production' AND environment = 'Production'
