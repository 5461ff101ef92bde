WITH marked AS (
    SELECT *, recorded_at > lag(recorded_at) OVER (PARTITION BY run_id ORDER BY recorded_at)
                            + INTERVAL 30 MINUTE AS opens
    FROM evaluation_metric
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY recorded_at) AS session
    FROM marked
)
SELECT run_id, min(recorded_at) AS first_at, max(recorded_at) AS last_at, count(*) AS snapshots,
       max(f1_score) AS best_f1
FROM numbered
GROUP BY run_id, session
