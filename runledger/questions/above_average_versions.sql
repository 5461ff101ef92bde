SELECT model_id, version_no,
       (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
       (round(sum(sum(f1_score * 10000)) OVER whole / sum(count(*)) OVER whole) / 10000)
           ::DECIMAL(5, 4) AS model_avg_f1
FROM training_run JOIN evaluation_metric USING (run_id)
WHERE status = 'Completed'
GROUP BY model_id, version_no
WINDOW whole AS (PARTITION BY model_id)
QUALIFY avg_f1 > model_avg_f1
