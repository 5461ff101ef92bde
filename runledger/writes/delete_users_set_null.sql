WITH erased AS (
    SELECT try_cast(payload AS JSON) ->> 'user_id' AS user_id
    FROM registry_write WHERE table_name = 'users' AND write_kind = 'delete'
    INTERSECT
    SELECT user_id FROM users
), mentions (table_name, row_key, action, user_id) AS (
    SELECT 'users', user_id, 'deleted', user_id FROM users
    UNION ALL
    SELECT 'user_link', concat_ws('|', user_id, object_type, object_id), 'deleted', user_id
    FROM user_link
    UNION ALL
    SELECT 'training_run', run_id, 'unlinked', user_id FROM training_run
    UNION ALL
    SELECT 'model_artifact', artifact_id, 'unlinked', user_id FROM model_artifact
)
SELECT * FROM mentions SEMI JOIN erased USING (user_id)
