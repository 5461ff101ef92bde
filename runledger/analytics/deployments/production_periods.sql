WITH serving AS (
    SELECT model_id, version_number, deployed_at, coalesce(retired_at, 'infinity') AS until
    FROM deployment
    WHERE environment = 'Production' AND status <> 'Failed' AND until >= deployed_at
), starts AS (
    SELECT DISTINCT model_id, deployed_at AS period_start
    FROM serving own
    WHERE NOT EXISTS (
        FROM serving other
        WHERE other.model_id = own.model_id
          AND other.deployed_at < own.deployed_at AND other.until >= own.deployed_at
    )
), periods AS (
    SELECT serving.model_id, period_start, nullif(max(until), 'infinity') AS period_end,
           count(*) AS deployments, count(DISTINCT version_number) AS versions
    FROM serving ASOF JOIN starts
        ON serving.model_id = starts.model_id AND deployed_at >= period_start
    GROUP BY ALL
)
SELECT *, date_diff(
    'microsecond', lag(period_end) OVER (PARTITION BY model_id ORDER BY period_start), period_start
) / 1e6 AS gap_seconds
FROM periods
