WITH ordered AS (
    SELECT *, lead(start_time) OVER history AS next_start,
           row_number() OVER history
           - row_number() OVER (PARTITION BY model_id, status ORDER BY start_time, run_id) AS series
    FROM training_run
    WHERE status IN ('Completed', 'Failed')
    WINDOW history AS (PARTITION BY model_id ORDER BY start_time, run_id)
)
SELECT model_id, first(run_id ORDER BY start_time, run_id) AS first_run_id, count(*) AS failures,
       min(start_time) AS first_start, max(start_time) AS last_start,
       count(DISTINCT user_id) AS distinct_users,
       last(next_start ORDER BY start_time, run_id) AS recovered_at
FROM ordered
WHERE status = 'Failed'
GROUP BY model_id, series
HAVING failures >= 3
