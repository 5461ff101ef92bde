WITH placed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, recorded_at) - to_hours(back) AS window_start, problem_type,
           f1_score, validation_loss,
           least(recall, accuracy, precision_score, f1_score, validation_loss) >= 0
           AND greatest(recall, accuracy, precision_score, f1_score) <= 1 AS is_valid
    FROM evaluation_metric JOIN training_run USING (run_id) JOIN model USING (model_id),
         unnest([0, 6, 12, 18]) AS overlapping (back)
)
SELECT window_start, problem_type, count(*) AS snapshots,
       count(*) FILTER (NOT is_valid) AS invalid_snapshots,
       (round(sum(f1_score * 10000) FILTER (is_valid) / count(*) FILTER (is_valid)) / 10000)
           ::DECIMAL(5, 4) AS avg_f1,
       max(validation_loss) FILTER (is_valid) AS max_vloss
FROM placed
GROUP BY ALL
