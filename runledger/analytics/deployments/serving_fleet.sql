WITH live AS (
    SELECT environment, model_id, try_cast(server_info AS JSON) AS server,
           if(json_type(server, 'replicas') IN ('BIGINT', 'UBIGINT'),
              try_cast(server ->> 'replicas' AS INTEGER), NULL) AS replicas
    FROM deployment WHERE status = 'Production'
)
SELECT environment,
       if(json_type(server, 'provider') = 'VARCHAR', server ->> 'provider', NULL) AS provider,
       if(json_type(server, 'region') = 'VARCHAR', server ->> 'region', NULL) AS region,
       if(json_type(server, 'instance') = 'VARCHAR', server ->> 'instance', NULL) AS instance,
       count(*) AS deployments, count(DISTINCT model_id) AS models,
       coalesce(sum(replicas), 0)::BIGINT AS total_replicas,
       count(*) - count(replicas) AS unknown_replicas
FROM live
GROUP BY ALL
