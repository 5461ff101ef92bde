WITH runs AS (
    SELECT *,
           (SELECT list_sort(list([parameter_name, data_type, value]))
            FROM hyperparameter WHERE run_id = r.run_id) AS settings,
           (SELECT list_sort(list([dataset_id, version_no, split_type]))
            FROM dataset_used WHERE run_id = r.run_id) AS inputs,
           (SELECT arg_max(f1_score, snapshot_id)
            FROM evaluation_metric WHERE run_id = r.run_id AND r.status = 'Completed') AS final_f1
    FROM training_run r
)
SELECT first(run_id ORDER BY start_time, run_id) AS first_run_id, model_id, version_no,
       count(*) AS runs, count(final_f1) AS scored_runs, min(final_f1) AS min_final_f1,
       max(final_f1) AS max_final_f1
FROM runs
WHERE settings IS NOT NULL
GROUP BY model_id, version_no, settings, inputs
HAVING count(*) > 1
