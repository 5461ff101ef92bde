SELECT 'evaluation_metric' AS table_name, rule, run_id || '|' || snapshot_id AS row_key
FROM (
    UNPIVOT evaluation_metric ON recall, accuracy, precision_score, f1_score, validation_loss
    INTO NAME rule VALUE reading
)
WHERE reading < 0 OR (reading > 1 AND rule <> 'validation_loss')
UNION ALL
SELECT 'model_artifact', 'file_size', artifact_id FROM model_artifact WHERE file_size <= 0
