WITH points AS (
    SELECT model_id, precision_score, recall, count(*) AS snapshots, min(run_id) AS run_id,
           first(snapshot_id ORDER BY run_id, snapshot_id) AS snapshot_id
    FROM training_run JOIN evaluation_metric USING (run_id)
    WHERE status = 'Completed'
    GROUP BY 1, 2, 3
)
SELECT * FROM points own
WHERE NOT EXISTS (
    FROM points rival
    WHERE rival.model_id = own.model_id
      AND rival.precision_score >= own.precision_score AND rival.recall >= own.recall
      AND rival.precision_score + rival.recall > own.precision_score + own.recall
)
