WITH writes AS (
    SELECT write_id, write_kind, sent_at, try_cast(payload AS JSON) ->> 'run_id' AS run_id,
           try_cast(payload AS JSON) ->> 'status' AS status
    FROM registry_write WHERE table_name = 'training_run'
), submissions AS (
    SELECT run_id, arg_min(sent_at, write_id) AS submitted_at
    FROM writes WHERE write_kind = 'insert' AND run_id IS NOT NULL
    GROUP BY run_id
)
SELECT s.run_id, submitted_at, arg_min(sent_at, write_id) AS finished_at,
       coalesce(arg_min(status, write_id), 'Unfinished') AS outcome
FROM submissions s
LEFT JOIN writes w ON w.run_id = s.run_id AND write_kind = 'update'
    AND status IN ('Completed', 'Failed', 'Cancelled')
    AND sent_at BETWEEN submitted_at AND submitted_at + INTERVAL 24 HOUR
GROUP BY ALL
