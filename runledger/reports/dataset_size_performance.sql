WITH training_sets AS (
    SELECT run_id, dataset_name, version_no AS dataset_version, num_rows, num_features, split_type
    FROM dataset_version JOIN dataset_used USING (dataset_id, version_no)
    WHERE split_type = 'Train'
), snapshots AS (
    SELECT run_id, model_name, algorithm, f1_score, accuracy, validation_loss
    FROM (FROM training_run WHERE status = 'Completed')
    JOIN model USING (model_id)
    JOIN model_version USING (model_id, version_no)
    JOIN evaluation_metric USING (run_id)
)
SELECT training_sets.* EXCLUDE (run_id), model_name, algorithm,
       (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
       (round(sum(accuracy * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_accuracy,
       (round(sum(validation_loss * 10000) / count(*)) / 10000)::DECIMAL(10, 4) AS avg_vloss,
       count(DISTINCT run_id) AS runs_using_this_dataset
FROM training_sets JOIN snapshots USING (run_id)
GROUP BY ALL
