WITH writes AS (
    SELECT DISTINCT write_id, sent_at, try_cast(payload AS JSON) AS f
    FROM registry_write WHERE table_name = 'model_version' AND write_kind = 'update'
), events AS (
    SELECT model_id, version_no, status, created_at AS valid_from, NULL AS write_id
    FROM model_version
    UNION ALL
    SELECT f ->> 'model_id', f ->> 'version_no', f ->> 'status', sent_at, write_id
    FROM writes WHERE (f ->> 'status') IN ('Staging', 'Production', 'Archived', 'Deprecated')
), changes AS (
    FROM events SEMI JOIN model_version USING (model_id, version_no)
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY model_id, version_no ORDER BY write_id NULLS FIRST)
)
SELECT model_id, version_no, row_number() OVER history AS period_no, status, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY model_id, version_no ORDER BY write_id NULLS FIRST)
