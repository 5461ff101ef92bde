SELECT u.*, count(*) AS versions_behind,
       last(newer.version_no ORDER BY newer.created_at, newer.version_no) AS newest_version,
       last(newer.num_rows::DECIMAL(38, 0) - used.num_rows
            ORDER BY newer.created_at, newer.version_no) AS row_difference
FROM dataset_used u
JOIN dataset_version used USING (dataset_id, version_no)
JOIN training_run USING (run_id)
JOIN dataset_version newer ON newer.dataset_id = u.dataset_id
    AND newer.created_at > used.created_at AND newer.created_at <= start_time
GROUP BY ALL
