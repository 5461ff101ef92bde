WITH completed AS (FROM training_run WHERE status = 'Completed')
SELECT model_name, category, problem_type, license_type, is_public, best.*,
       (SELECT array_to_string(list_sort(list(DISTINCT dataset_name)), ' | ')
        FROM completed JOIN dataset_used USING (run_id) JOIN dataset_version USING (dataset_id)
        WHERE model_id = m.model_id) AS datasets_used,
       latest.*,
       if(deploy_status = 'Production',
          if(best_f1 >= 0.8, 'LIVE & HIGH PERFORMING', 'LIVE - NEEDS ATTENTION'),
          if(best_f1 IS NULL, 'NO COMPLETED RUNS', 'TRAINED - NOT DEPLOYED')) AS lifecycle_status
FROM model m
LEFT JOIN LATERAL (
    SELECT version_no AS best_version, algorithm AS best_algorithm, f1_score AS best_f1,
           accuracy AS best_accuracy, validation_loss AS best_vloss
    FROM completed
    JOIN evaluation_metric USING (run_id)
    LEFT JOIN model_version USING (model_id, version_no)
    WHERE completed.model_id = m.model_id
    ORDER BY f1_score DESC, run_id, snapshot_id LIMIT 1
) best ON true
LEFT JOIN LATERAL (
    SELECT status AS deploy_status, environment AS deploy_env, server_info AS deploy_server,
           deployed_at
    FROM deployment WHERE model_id = m.model_id
    ORDER BY deployed_at DESC, deployment_id LIMIT 1
) latest ON true
