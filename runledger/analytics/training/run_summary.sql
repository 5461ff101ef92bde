SELECT run_id, model_id, version_no, status,
       date_diff('microsecond', start_time, end_time) / 1e6 AS duration_seconds, scores.*,
       (SELECT count(*) FROM hyperparameter WHERE run_id = r.run_id) AS parameters,
       (SELECT count(*) FROM dataset_used WHERE run_id = r.run_id) AS dataset_versions, files.*
FROM training_run r,
LATERAL (
    SELECT count(*) AS snapshots, arg_max(f1_score, snapshot_id) AS final_f1,
           arg_max(validation_loss, snapshot_id) AS final_vloss, max(f1_score) AS best_f1,
           first(snapshot_id ORDER BY f1_score DESC, snapshot_id) AS best_snapshot_id
    FROM evaluation_metric WHERE run_id = r.run_id
) scores, LATERAL (
    SELECT count(*) AS artifacts, coalesce(sum(file_size), 0)::DECIMAL(38, 0) AS artifact_bytes
    FROM model_artifact WHERE run_id = r.run_id
) files
