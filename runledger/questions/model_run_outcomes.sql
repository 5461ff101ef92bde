SELECT model_id, count(*) AS runs, count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Failed') AS failed,
       count(*) FILTER (status = 'Cancelled') AS cancelled
FROM training_run GROUP BY model_id
