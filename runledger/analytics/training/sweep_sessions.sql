WITH finals AS (
    SELECT run_id, 'Completed' AS status, arg_max(f1_score, snapshot_id) AS final_f1
    FROM evaluation_metric GROUP BY run_id
), marked AS (
    SELECT *, start_time > lag(start_time) OVER (PARTITION BY user_id, model_id ORDER BY start_time)
                           + INTERVAL 30 MINUTE AS opens
    FROM training_run LEFT JOIN finals USING (run_id, status)
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id, model_id ORDER BY start_time)
        AS session
    FROM marked
)
SELECT user_id, model_id, min(start_time) AS session_start, max(start_time) AS last_start,
       count(*) AS runs, count(*) FILTER (status = 'Failed') AS failed_runs,
       first(run_id ORDER BY final_f1 DESC, run_id) FILTER (final_f1 IS NOT NULL) AS best_run_id,
       max(final_f1) AS best_final_f1
FROM numbered
GROUP BY user_id, model_id, session
