SELECT model_id, version_no,
       (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
       rank() OVER (PARTITION BY model_id ORDER BY avg_f1 DESC) AS version_rank
FROM training_run JOIN evaluation_metric USING (run_id)
WHERE status = 'Completed'
GROUP BY model_id, version_no
