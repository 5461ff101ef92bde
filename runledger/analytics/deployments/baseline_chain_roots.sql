WITH RECURSIVE rooted AS (
    SELECT deployment_id, model_id, deployment_id AS root_id, 0::BIGINT AS depth,
           0::BIGINT AS model_switches
    FROM deployment own
    WHERE NOT EXISTS (FROM deployment WHERE deployment_id = own.compared_with)
    UNION ALL
    SELECT d.deployment_id, d.model_id, root_id, depth + 1,
           model_switches + (d.model_id <> rooted.model_id)::INTEGER
    FROM rooted JOIN deployment d ON d.compared_with = rooted.deployment_id
)
SELECT deployment_id, root_id, depth, model_switches, root_id IS NULL AS loops
FROM deployment LEFT JOIN rooted USING (deployment_id)
