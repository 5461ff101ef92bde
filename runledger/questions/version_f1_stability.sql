WITH finals AS (
    SELECT model_id, version_no, arg_max(f1_score, snapshot_id) * 10000 AS units
    FROM training_run JOIN evaluation_metric USING (run_id)
    WHERE status = 'Completed'
    GROUP BY model_id, version_no, run_id
)
SELECT model_id, version_no, count(*) AS runs,
       (round(round(stddev_samp(units), 8)) / 10000)::DECIMAL(6, 4) AS f1_std_dev
FROM finals GROUP BY ALL
