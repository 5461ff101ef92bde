SELECT run_id, r.status, model_id, version_no, v.status AS stage
FROM training_run r JOIN model_version v USING (model_id, version_no)
WHERE stage IN ('Archived', 'Deprecated')
