SELECT strftime(created_at, '%Y-%m') AS year_month, role, count(*) AS signups
FROM users GROUP BY ALL
