SELECT run_id, count(*) AS snapshots, max(snapshot_id) AS last_snapshot_id,
       arg_max(f1_score, snapshot_id) AS last_f1,
       arg_max(validation_loss, snapshot_id) AS last_vloss,
       min(validation_loss) AS min_vloss, max(recorded_at) AS last_seen_at,
       last_vloss > 2 * min_vloss AS diverging
FROM evaluation_metric
GROUP BY run_id
