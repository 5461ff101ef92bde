WITH rates AS (
    SELECT run_id, try_cast(trim(value) AS DOUBLE) AS rate
    FROM hyperparameter
    WHERE (parameter_name, data_type) = ('learning_rate', 'float')
      AND regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
), buckets (lr_bucket, upper_bound) AS (
    VALUES ('very_low', 1e-3), ('low', 1e-2), ('medium', 5e-2), ('high', 1e-1), ('very_high', 1e12)
), finals AS (
    SELECT run_id, arg_max(f1_score, snapshot_id) AS final_f1 FROM evaluation_metric GROUP BY run_id
)
SELECT algorithm, lr_bucket, count(*) AS runs,
       (round(sum(final_f1 * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS mean_final_f1,
       max(final_f1) AS best_final_f1,
       rank() OVER (PARTITION BY algorithm ORDER BY mean_final_f1 DESC) AS bucket_rank
FROM (FROM training_run WHERE status = 'Completed')
JOIN model_version USING (model_id, version_no)
JOIN finals USING (run_id)
JOIN rates USING (run_id)
ASOF JOIN buckets ON rate < upper_bound
WHERE abs(rate) < 1e12
GROUP BY algorithm, lr_bucket
