SELECT artifact_id, file_size, email FROM model_artifact LEFT JOIN users USING (user_id)
