SELECT c.deployment_id, c.model_id, b.deployment_id AS baseline_id, b.model_id AS baseline_model_id
FROM deployment c JOIN deployment b ON b.deployment_id = c.compared_with
WHERE c.model_id <> b.model_id
