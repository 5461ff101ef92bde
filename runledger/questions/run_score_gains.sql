SELECT run_id, arg_max(f1_score, snapshot_id) - arg_min(f1_score, snapshot_id) AS f1_gain,
       (round(f1_gain * 1000000 / count(*)) / 10000)::DECIMAL(8, 4) AS gain_per_100_snapshots
FROM training_run JOIN evaluation_metric USING (run_id)
WHERE status = 'Completed'
GROUP BY run_id
