WITH snapshots AS (
    SELECT model_id, model_name, category, problem_type, version_no, algorithm,
           f1_score, accuracy, precision_score, recall
    FROM (FROM training_run WHERE status = 'Completed')
    JOIN model USING (model_id)
    JOIN model_version USING (model_id, version_no)
    JOIN evaluation_metric USING (run_id)
), winners AS (
    FROM snapshots QUALIFY f1_score = max(f1_score) OVER (PARTITION BY model_id)
)
SELECT model_name, category, problem_type, version_no AS best_version,
       algorithm AS best_algorithm, f1_score AS best_f1, accuracy AS best_accuracy,
       precision_score AS best_precision, recall AS best_recall,
       1 + (SELECT count(*) FROM winners rival WHERE rival.f1_score > own.f1_score) AS global_rank
FROM winners own
