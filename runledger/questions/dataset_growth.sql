SELECT dataset_id, version_no, num_rows,
       num_rows::DECIMAL(38, 0)
       - lag(num_rows) OVER (PARTITION BY dataset_id ORDER BY created_at, version_no) AS added
FROM dataset_version
