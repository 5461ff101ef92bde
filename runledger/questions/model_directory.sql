SELECT model_id, model_name AS name, problem_type AS task, license_type AS license, is_public
FROM model
