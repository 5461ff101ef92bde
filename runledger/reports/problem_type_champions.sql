WITH entrants AS (
    SELECT problem_type, model_name, version_no, algorithm,
           sum(f1_score * 10000) AS f1_units, count(*) AS n,
           (round(f1_units / n) / 10000)::DECIMAL(5, 4) AS avg_f1,
           (round(sum(accuracy * 10000) / n) / 10000)::DECIMAL(5, 4) AS avg_acc,
           (round(sum(validation_loss * 10000) / n) / 10000)::DECIMAL(10, 4) AS avg_vloss,
           count(DISTINCT run_id) AS run_count
    FROM (FROM training_run WHERE status = 'Completed')
    JOIN model USING (model_id)
    JOIN model_version USING (model_id, version_no)
    JOIN evaluation_metric USING (run_id)
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (f1_units, n)
FROM entrants own
WHERE NOT EXISTS (
    FROM entrants rival
    WHERE rival.problem_type = own.problem_type AND rival.f1_units * own.n > own.f1_units * rival.n
)
