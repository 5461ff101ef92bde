SELECT artifact_id, file_path, file_size, a.run_id,
       CASE WHEN r.run_id IS NULL THEN 'no_run'
            WHEN r.status IN ('Failed', 'Cancelled') THEN 'failed_run'
            WHEN v.status IN ('Archived', 'Deprecated') THEN 'shelved_version' END AS reason
FROM model_artifact a
LEFT JOIN training_run r ON r.run_id = a.run_id
LEFT JOIN model_version v ON v.model_id = r.model_id AND v.version_no = r.version_no
WHERE reason IS NOT NULL AND NOT EXISTS (
    FROM deployment d
    WHERE d.model_id = r.model_id AND d.version_number = r.version_no
      AND d.status IN ('Production', 'Staging')
)
