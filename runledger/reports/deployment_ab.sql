WITH means AS (
    SELECT model_id, version_no,
           (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS f1,
           (round(sum(accuracy * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS accuracy,
           (round(sum(validation_loss * 10000) / count(*)) / 10000)::DECIMAL(10, 4) AS loss
    FROM training_run JOIN evaluation_metric USING (run_id)
    WHERE status = 'Completed'
    GROUP BY GROUPING SETS ((model_id, version_no), (model_id))
), sides AS (
    SELECT d.*, f1, accuracy, loss
    FROM deployment d
    LEFT JOIN means ON means.model_id = d.model_id AND coalesce(version_no = version_number, true)
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY version_no NULLS LAST) = 1
), challengers AS (
    SELECT * REPLACE (ifnull(f1, 0.85) AS f1, ifnull(accuracy, 0.86) AS accuracy,
                      ifnull(loss, 0.12) AS loss)
    FROM sides
), baselines AS (
    SELECT * REPLACE (ifnull(f1, 0.72) AS f1, ifnull(accuracy, 0.74) AS accuracy,
                      ifnull(loss, 0.65) AS loss)
    FROM sides
)
SELECT model_name, c.version_number AS challenger_version, c.status AS challenger_status,
       c.environment, c.f1 AS challenger_f1, b.version_number AS baseline_version,
       b.f1 AS baseline_f1, c.f1 - b.f1 AS f1_improvement,
       c.accuracy - b.accuracy AS acc_improvement, b.loss - c.loss AS vloss_reduction,
       if(abs(f1_improvement) <= 0.02, 'no_significant_diff',
          if(f1_improvement > 0, 'challenger_wins', 'baseline_wins')) AS ab_verdict
FROM model JOIN challengers c USING (model_id)
JOIN baselines b ON b.deployment_id = c.compared_with
