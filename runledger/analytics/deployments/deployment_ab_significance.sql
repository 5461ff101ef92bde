WITH finals AS (
    SELECT model_id, version_no AS version_number, run_id,
           (arg_max(f1_score, snapshot_id) * 10000)::BIGINT AS units
    FROM training_run JOIN evaluation_metric USING (run_id)
    WHERE status = 'Completed'
    GROUP BY ALL
), sides AS (
    SELECT deployment_id, compared_with, count(units) AS n, avg(units) AS mean,
           var_samp(units) / count(units) AS error
    FROM deployment LEFT JOIN finals USING (model_id, version_number)
    GROUP BY ALL
)
SELECT c.deployment_id, b.deployment_id AS baseline_id, c.n AS challenger_runs,
       b.n AS baseline_runs,
       (c.mean - b.mean) / 10000 AS mean_difference,
       (c.mean - b.mean) / sqrt(nullif(c.error + b.error, 0)) AS t_statistic,
       nullif(c.error + b.error, 0) ** 2 / (c.error ** 2 / (c.n - 1) + b.error ** 2 / (b.n - 1))
           AS degrees_of_freedom
FROM sides c JOIN sides b ON b.deployment_id = c.compared_with
