SELECT model_id, version_no, count(*) AS snapshots,
       count(*) FILTER (recorded_at >= '2025-10-01') AS added_snapshots,
       count(DISTINCT run_id) AS run_count,
       (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
       (round(sum(accuracy * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_acc,
       (round(sum(validation_loss * 10000) / count(*)) / 10000)::DECIMAL(10, 4) AS avg_vloss
FROM training_run JOIN evaluation_metric USING (run_id)
WHERE status = 'Completed'
GROUP BY ALL
