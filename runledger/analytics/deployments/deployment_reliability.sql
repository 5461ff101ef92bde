WITH rollouts AS (
    SELECT strftime(deployed_at, '%Y-%m') AS year_month, environment, d.status,
           date_diff('microsecond', created_at, deployed_at) / 3.6e9 AS lead_hours,
           date_diff('microsecond', deployed_at, retired_at) / 3.6e9 AS life_hours
    FROM deployment d
    LEFT JOIN model_version v ON v.model_id = d.model_id AND version_no = version_number
)
SELECT year_month, environment, count(*) AS deployments,
       count(*) FILTER (status = 'Failed') AS failed,
       count(*) FILTER (status = 'Rolled Back') AS rolled_back,
       (round(1000 * (failed + rolled_back) / deployments) / 10)::DECIMAL(4, 1) AS failure_rate_pct,
       median(lead_hours) FILTER (lead_hours >= 0) AS median_lead_hours,
       median(life_hours) FILTER (life_hours >= 0) AS median_life_hours
FROM rollouts
GROUP BY year_month, environment
