SELECT run_id, status,
       CASE WHEN end_time IS NULL OR end_time < start_time THEN 'unknown'
            WHEN end_time < start_time + INTERVAL 1 HOUR THEN 'minutes'
            WHEN end_time < start_time + INTERVAL 1 DAY THEN 'hours'
            ELSE 'days' END AS duration_band
FROM training_run
