SELECT model_id, model_name, user_id AS owner_id
FROM model LEFT JOIN user_link ON object_id = model_id AND object_type = 'model' AND role = 'Owner'
