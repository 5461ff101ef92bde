SELECT status, median(date_diff('microsecond', start_time, end_time) / 1e6) AS median_seconds
FROM training_run WHERE end_time >= start_time GROUP BY status
