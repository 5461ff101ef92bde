WITH records AS (
    SELECT problem_type, recorded_at, model_id, run_id, snapshot_id, f1_score,
           max(f1_score) OVER (
               PARTITION BY problem_type ORDER BY recorded_at, f1_score DESC, run_id, snapshot_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS previous_record
    FROM training_run JOIN model USING (model_id) JOIN evaluation_metric USING (run_id)
    WHERE status = 'Completed'
    QUALIFY coalesce(f1_score > previous_record, true)
)
SELECT *, lead(recorded_at) OVER (PARTITION BY problem_type ORDER BY recorded_at) AS beaten_at
FROM records
