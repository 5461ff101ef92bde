WITH judged AS (
  SELECT *, recorded_at < TIMESTAMP '2025-10-01'
    AND run_id IN (SELECT run_id FROM training_run WHERE status IN ('Completed', 'Failed', 'Cancelled'))
    AND snapshot_id > min(snapshot_id) OVER run AND snapshot_id < max(snapshot_id) OVER run
    AND f1_score < max(f1_score) OVER run AS archived
  FROM evaluation_metric WINDOW run AS (PARTITION BY run_id))
SELECT run_id, count(*) FILTER (NOT archived) AS kept_snapshots, count(*) FILTER (archived) AS archived_snapshots,
  coalesce(sum(f1_score) FILTER (archived), 0)::DECIMAL(28, 4) AS archived_f1_sum,
  coalesce(sum(accuracy) FILTER (archived), 0)::DECIMAL(28, 4) AS archived_accuracy_sum,
  coalesce(sum(validation_loss) FILTER (archived), 0)::DECIMAL(28, 4) AS archived_vloss_sum
FROM judged GROUP BY run_id
