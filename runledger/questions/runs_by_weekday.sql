SELECT strftime(start_time, '%a') AS weekday, status, count(*) AS runs
FROM training_run GROUP BY ALL
