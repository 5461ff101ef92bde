WITH rates AS (
    SELECT run_id, trim(value) AS numeral, try_cast(numeral AS DOUBLE) AS rate
    FROM hyperparameter
    WHERE (parameter_name, data_type) = ('learning_rate', 'float')
      AND regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
), buckets (bucket, upper_bound) AS (
    VALUES ('very_low', 1e-3), ('low', 1e-2), ('medium', 5e-2), ('high', 1e-1), ('very_high', 1e12)
)
SELECT model_name, algorithm,
       round(try_cast(numeral AS DECIMAL(38, 26)), 6)::DECIMAL(19, 6) AS learning_rate,
       f1_score AS final_f1, accuracy AS final_accuracy, validation_loss AS final_vloss,
       (SELECT arg_min(bucket, upper_bound) FROM buckets WHERE rate < upper_bound) AS lr_bucket
FROM (FROM training_run WHERE status = 'Completed')
JOIN model USING (model_id)
JOIN model_version USING (model_id, version_no)
JOIN evaluation_metric USING (run_id)
JOIN rates USING (run_id)
WHERE abs(rate) < 1e12
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY run_id)
