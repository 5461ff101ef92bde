WITH marked AS (
    SELECT *, coalesce(validation_loss < min(validation_loss) OVER (
        PARTITION BY run_id ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS improves
    FROM evaluation_metric SEMI JOIN (FROM training_run WHERE status = 'Completed') USING (run_id)
), stalls AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (
        PARTITION BY run_id ORDER BY snapshot_id ROWS 2 PRECEDING
    ) AS stalled
    FROM marked
), stops AS (
    SELECT *, min(snapshot_id) FILTER (stalled = 3) OVER (PARTITION BY run_id) AS stop_snapshot_id
    FROM stalls
), judged AS (
    SELECT *, improves AND coalesce(snapshot_id < stop_snapshot_id, true) AS counts FROM stops
)
SELECT run_id, count(*) AS snapshots, stop_snapshot_id,
       max(snapshot_id) FILTER (counts) AS kept_snapshot_id,
       arg_max(f1_score, snapshot_id) FILTER (counts) AS kept_f1,
       arg_max(f1_score, snapshot_id) AS final_f1,
       count(*) FILTER (snapshot_id > stop_snapshot_id) AS snapshots_after_stop
FROM judged
GROUP BY run_id, stop_snapshot_id
