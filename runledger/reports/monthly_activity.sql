SELECT strftime(start_time, '%Y-%m') AS year_month, count(status) AS total_runs,
       count_if(status = 'Completed')::BIGINT AS completed,
       count_if(status = 'Failed')::BIGINT AS failed,
       count_if(status = 'Cancelled')::BIGINT AS cancelled,
       (round(1000 * completed / total_runs) / 10)::DECIMAL(4, 1) AS success_rate_pct,
       count(DISTINCT user_id) AS active_users, count(DISTINCT model_id) AS models_trained
FROM training_run
GROUP BY year_month
