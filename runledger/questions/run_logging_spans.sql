SELECT run_id, min(recorded_at) AS first_logged_at, max(recorded_at) AS last_logged_at,
       min(validation_loss) AS min_vloss, max(validation_loss) AS max_vloss
FROM evaluation_metric GROUP BY run_id
