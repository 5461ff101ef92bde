SELECT artifact_id, file_path, file_size,
       (SELECT string_agg(DISTINCT kind, ',' ORDER BY kind) FROM unnest(a.file_types) AS t (kind))
           AS file_types,
       a.run_id, r.status AS run_status, r.model_id, model_name, r.version_no AS model_version,
       algorithm, u.dataset_id, dataset_name, u.version_no AS dataset_version, split_type
FROM model_artifact a
LEFT JOIN training_run r ON r.run_id = a.run_id
LEFT JOIN model m ON m.model_id = r.model_id
LEFT JOIN model_version v ON v.model_id = r.model_id AND v.version_no = r.version_no
LEFT JOIN dataset_used u ON u.run_id = r.run_id
LEFT JOIN dataset_version d ON d.dataset_id = u.dataset_id AND d.version_no = u.version_no
