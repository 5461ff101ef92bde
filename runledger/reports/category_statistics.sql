WITH snapshots AS (
    SELECT *, (f1_score * 10000)::DOUBLE AS f1_units
    FROM (FROM training_run WHERE status = 'Completed')
    SEMI JOIN model_version USING (model_id, version_no)
    JOIN model USING (model_id)
    JOIN evaluation_metric USING (run_id)
)
SELECT category, problem_type,
       count(DISTINCT run_id) AS total_runs, count(DISTINCT model_id) AS model_count,
       (round(sum(accuracy * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_accuracy,
       (round(sum(f1_units) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
       (round(sum(validation_loss * 10000) / count(*)) / 10000)::DECIMAL(10, 4) AS avg_vloss,
       (round(round(stddev_samp(f1_units), 8)) / 10000)::DECIMAL(6, 4) AS f1_std_dev,
       min(f1_score) AS min_f1, max(f1_score) AS max_f1,
       (round(median(f1_units)) / 10000)::DECIMAL(5, 4) AS median_f1
FROM snapshots
GROUP BY ALL
