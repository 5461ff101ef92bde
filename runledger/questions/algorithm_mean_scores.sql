SELECT algorithm, count(*) AS snapshots,
       (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
       (round(sum(accuracy * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_acc,
       (round(sum(validation_loss * 10000) / count(*)) / 10000)::DECIMAL(10, 4) AS avg_vloss
FROM (FROM training_run WHERE status = 'Completed')
JOIN model_version USING (model_id, version_no)
JOIN evaluation_metric USING (run_id)
GROUP BY algorithm
