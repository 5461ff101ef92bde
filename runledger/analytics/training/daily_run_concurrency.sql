WITH runs AS (
    SELECT start_time, end_time FROM training_run WHERE end_time > start_time
), days AS (
    SELECT start_time::DATE AS day, count(*) AS runs_started FROM runs GROUP BY day
), instants AS (
    SELECT start_time AS instant FROM runs UNION SELECT day::TIMESTAMP FROM days
), levels AS (
    SELECT instant::DATE AS day, instant, count(*) AS active
    FROM instants JOIN runs ON start_time <= instant AND instant < end_time
    GROUP BY instant
), busy AS (
    SELECT day, sum(date_diff('microsecond', greatest(start_time, day), least(end_time, day + 1)))
                / 1e6 AS busy_seconds
    FROM days JOIN runs ON start_time < day + 1 AND end_time > day
    GROUP BY day
)
SELECT day, runs_started, max(active) AS peak_concurrent,
       first(instant ORDER BY active DESC, instant) AS peak_at, busy_seconds
FROM days JOIN levels USING (day) JOIN busy USING (day)
GROUP BY ALL
