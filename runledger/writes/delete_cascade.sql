WITH requests AS (
    SELECT table_name AS entity, try_cast(payload AS JSON) AS f
    FROM registry_write WHERE write_kind = 'delete'
), models AS (
    FROM model WHERE model_id IN (SELECT f ->> 'model_id' FROM requests WHERE entity = 'model')
), versions AS (
    FROM model_version SEMI JOIN models USING (model_id)
), datasets AS (
    FROM dataset_version
    WHERE dataset_id IN (SELECT f ->> 'dataset_id' FROM requests WHERE entity = 'dataset')
), runs AS (
    FROM training_run
    WHERE run_id IN (SELECT f ->> 'run_id' FROM requests WHERE entity = 'training_run')
       OR [model_id, version_no] IN (SELECT [model_id, version_no] FROM versions)
), deployments AS (
    FROM deployment
    WHERE deployment_id IN (SELECT f ->> 'deployment_id' FROM requests WHERE entity = 'deployment')
       OR [model_id, version_number] IN (SELECT [model_id, version_no] FROM versions)
), deleted (table_name, row_key) AS (
    SELECT 'model', model_id FROM models
    UNION ALL SELECT 'model_version', model_id || '|' || version_no FROM versions
    UNION ALL SELECT 'dataset_version', dataset_id || '|' || version_no FROM datasets
    UNION ALL SELECT 'training_run', run_id FROM runs
    UNION ALL SELECT 'deployment', deployment_id FROM deployments
    UNION ALL SELECT 'hyperparameter', run_id || '|' || parameter_name
    FROM hyperparameter SEMI JOIN runs USING (run_id)
    UNION ALL SELECT 'evaluation_metric', run_id || '|' || snapshot_id
    FROM evaluation_metric SEMI JOIN runs USING (run_id)
    UNION ALL SELECT 'dataset_used', concat_ws('|', run_id, dataset_id, version_no)
    FROM dataset_used
    WHERE run_id IN (SELECT run_id FROM runs)
       OR [dataset_id, version_no] IN (SELECT [dataset_id, version_no] FROM datasets)
    UNION ALL SELECT 'model_artifact', artifact_id
    FROM model_artifact
    WHERE run_id IN (SELECT run_id FROM runs)
       OR artifact_id IN (SELECT f ->> 'artifact_id' FROM requests WHERE entity = 'model_artifact')
    UNION ALL SELECT 'user_link', concat_ws('|', user_id, object_type, object_id)
    FROM user_link
    WHERE CASE object_type
        WHEN 'model' THEN object_id IN (SELECT model_id FROM models)
        WHEN 'dataset' THEN object_id IN (SELECT dataset_id FROM datasets)
        WHEN 'deployment' THEN object_id IN (SELECT deployment_id FROM deployments)
    END
)
SELECT *, 'deleted' AS action FROM deleted
UNION ALL
SELECT 'deployment', deployment_id, 'unlinked'
FROM deployment ANTI JOIN deployments USING (deployment_id)
WHERE compared_with IN (SELECT deployment_id FROM deployments)
