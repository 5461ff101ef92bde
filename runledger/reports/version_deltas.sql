WITH means AS (
    SELECT model_id, model_name, version_no, algorithm,
           (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
           (round(sum(accuracy * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_acc,
           (round(sum(validation_loss * 10000) / count(*)) / 10000)::DECIMAL(10, 4) AS avg_vloss,
           count(DISTINCT run_id) AS run_count
    FROM (FROM training_run WHERE status = 'Completed')
    JOIN model USING (model_id)
    JOIN model_version USING (model_id, version_no)
    JOIN evaluation_metric USING (run_id)
    GROUP BY ALL
)
SELECT own.* EXCLUDE (model_id),
       own.avg_f1 - earlier.avg_f1 AS f1_delta_vs_prev,
       own.avg_vloss - earlier.avg_vloss AS loss_delta_vs_prev
FROM means own
ASOF LEFT JOIN means earlier
    ON own.model_id = earlier.model_id AND own.version_no > earlier.version_no
