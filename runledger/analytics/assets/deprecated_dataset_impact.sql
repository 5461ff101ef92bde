WITH readers AS (
    SELECT dataset_id, u.version_no, run_id, model_id, r.version_no AS version_number
    FROM dataset_used u JOIN training_run r USING (run_id) WHERE status = 'Completed'
)
SELECT dataset_id, version_no, dataset_name, runs, models, model_versions, artifacts,
       artifact_bytes, live_deployments
FROM dataset_version v,
LATERAL (
    SELECT count(*) AS runs, count(DISTINCT model_id) AS models,
           count(DISTINCT (model_id, version_number)) AS model_versions
    FROM readers WHERE dataset_id = v.dataset_id AND version_no = v.version_no
), LATERAL (
    SELECT count(*) AS artifacts, coalesce(sum(file_size), 0)::DECIMAL(38, 0) AS artifact_bytes
    FROM readers JOIN model_artifact USING (run_id)
    WHERE dataset_id = v.dataset_id AND version_no = v.version_no
), LATERAL (
    SELECT count(DISTINCT deployment_id) AS live_deployments
    FROM readers JOIN deployment d USING (model_id, version_number)
    WHERE dataset_id = v.dataset_id AND version_no = v.version_no AND d.status = 'Production'
)
WHERE status = 'Deprecated'
