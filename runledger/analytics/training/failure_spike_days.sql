WITH days AS (
    SELECT start_time::DATE AS day, count(*) AS runs, count(*) FILTER (status = 'Failed') AS failed
    FROM training_run GROUP BY day
), compared AS (
    SELECT own.*, coalesce(sum(past.runs), 0)::BIGINT AS baseline_runs,
           coalesce(sum(past.failed), 0)::BIGINT AS baseline_failed,
           sum(past.failed) / sum(past.runs) AS p
    FROM days own LEFT JOIN days past ON own.day - past.day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE (p), runs * p AS expected_failed,
       expected_failed + 3 * sqrt(runs * p * (1 - p)) AS limit_failed,
       coalesce(failed > round(limit_failed, 10), false) AS is_spike
FROM compared
