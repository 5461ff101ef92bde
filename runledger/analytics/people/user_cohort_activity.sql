WITH members AS (
    SELECT user_id, created_at AS signed_up, strftime(created_at, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users
)
SELECT cohort_month, date_diff('month', signed_up, start_time)::INTEGER AS months_since,
       cohort_size, count(DISTINCT user_id) AS active_users, count(*) AS runs,
       (round(1000 * active_users / cohort_size) / 10)::DECIMAL(4, 1) AS active_pct
FROM members JOIN training_run USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
