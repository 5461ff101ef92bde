WITH means AS (
    SELECT model_id, version_no,
           (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS f1
    FROM training_run JOIN evaluation_metric USING (run_id)
    WHERE status = 'Completed'
    GROUP BY model_id, ROLLUP (version_no)
)
SELECT deployment_id, coalesce(own.f1, whole.f1) AS expected_f1
FROM deployment d
LEFT JOIN means own ON own.model_id = d.model_id AND own.version_no = version_number
LEFT JOIN means whole ON whole.model_id = d.model_id AND whole.version_no IS NULL
