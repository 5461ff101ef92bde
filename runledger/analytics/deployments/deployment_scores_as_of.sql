WITH snapshots AS (
    FROM training_run JOIN evaluation_metric USING (run_id) WHERE status = 'Completed'
), known AS (
    SELECT deployment_id, d.model_id, version_number, deployed_at, f1_score,
           if(version_no = version_number, f1_score, NULL) AS own_f1
    FROM deployment d
    LEFT JOIN snapshots s ON s.model_id = d.model_id AND recorded_at <= deployed_at
)
SELECT deployment_id, model_id, version_number, deployed_at, count(own_f1) AS version_snapshots,
       (round(sum(own_f1 * 10000) / count(own_f1)) / 10000)::DECIMAL(5, 4) AS version_avg_f1,
       max(own_f1) AS version_best_f1, max(f1_score) AS model_best_f1
FROM known
GROUP BY ALL
