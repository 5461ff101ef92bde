SELECT problem_type, algorithm,
       (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
       rank() OVER (PARTITION BY problem_type ORDER BY avg_f1 DESC) AS algorithm_rank
FROM (FROM training_run WHERE status = 'Completed')
JOIN model USING (model_id)
JOIN model_version USING (model_id, version_no)
JOIN evaluation_metric USING (run_id)
GROUP BY problem_type, algorithm
