WITH best AS (
  SELECT model_id, version_no AS version_number, run_id, f1_score AS best_f1
  FROM training_run JOIN evaluation_metric USING (run_id) WHERE status = 'Completed'
  QUALIFY row_number() OVER (PARTITION BY model_id, version_no ORDER BY f1_score DESC, run_id) = 1)
SELECT deployment_id, model_id, version_number, run_id, best_f1,
  ARRAY(SELECT struct_pack(parameter_name, data_type, value) FROM hyperparameter h
        WHERE h.run_id = best.run_id ORDER BY parameter_name) AS settings,
  ARRAY(SELECT struct_pack(dataset_id, version_no, split_type, dataset_name)
        FROM dataset_used u LEFT JOIN dataset_version USING (dataset_id, version_no)
        WHERE u.run_id = best.run_id ORDER BY dataset_id, version_no) AS datasets,
  ARRAY(SELECT struct_pack(artifact_id, file_path, file_size) FROM model_artifact a
        WHERE a.run_id = best.run_id ORDER BY artifact_id) AS artifacts,
  ARRAY(SELECT DISTINCT email FROM user_link l JOIN users USING (user_id)
        WHERE object_type = 'deployment' AND l.role = 'Owner' AND object_id = deployment_id ORDER BY email) AS owners
FROM deployment LEFT JOIN best USING (model_id, version_number) WHERE status = 'Production'
