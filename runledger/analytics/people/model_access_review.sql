WITH roles AS (
    SELECT object_id AS model_id, user_id, role, role IN ('Owner', 'Editor') AS may_write,
           EXISTS (FROM training_run WHERE model_id = object_id AND user_id = l.user_id) AS has_run
    FROM user_link l SEMI JOIN users USING (user_id)
    WHERE object_type = 'model'
), started AS (
    SELECT model_id, user_id, email IS NOT NULL AS is_known,
           is_known AND may_write IS NOT TRUE AS is_outside
    FROM training_run LEFT JOIN users USING (user_id) LEFT JOIN roles USING (model_id, user_id)
)
SELECT model_id, model_name, owners, editors, viewers, runs, unattributed_runs, outside_runs,
       outside_users, idle_writers
FROM model m,
LATERAL (
    SELECT count(*) FILTER (role = 'Owner') AS owners, count(*) FILTER (role = 'Editor') AS editors,
           count(*) FILTER (role = 'Viewer') AS viewers,
           count(*) FILTER (may_write AND NOT has_run) AS idle_writers
    FROM roles WHERE model_id = m.model_id
), LATERAL (
    SELECT count(*) AS runs, count(*) FILTER (NOT is_known) AS unattributed_runs,
           count(*) FILTER (is_outside) AS outside_runs,
           count(DISTINCT user_id) FILTER (is_outside) AS outside_users
    FROM started WHERE model_id = m.model_id
)
