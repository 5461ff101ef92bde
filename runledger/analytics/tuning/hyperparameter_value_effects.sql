WITH finals AS (
    SELECT run_id, 'Completed' AS status, arg_max(f1_score, snapshot_id) * 10000 AS units
    FROM evaluation_metric GROUP BY run_id
), settings AS (
    SELECT algorithm, parameter_name, value, r.status, units,
           (round(sum(units) OVER norm / nullif(count(units) OVER norm, 0)) / 10000)::DECIMAL(5, 4)
               AS parameter_mean_f1
    FROM training_run r
    LEFT JOIN finals USING (run_id, status)
    JOIN model_version USING (model_id, version_no)
    JOIN hyperparameter USING (run_id)
    WHERE r.status IN ('Completed', 'Failed')
    WINDOW norm AS (PARTITION BY algorithm, parameter_name)
)
SELECT algorithm, parameter_name, value, count(*) AS runs,
       count(*) FILTER (status = 'Failed') AS failed_runs, count(units) AS scored_runs,
       (round(sum(units) / count(units)) / 10000)::DECIMAL(5, 4) AS mean_final_f1,
       parameter_mean_f1, mean_final_f1 - parameter_mean_f1 AS f1_lift
FROM settings
GROUP BY algorithm, parameter_name, value, parameter_mean_f1
