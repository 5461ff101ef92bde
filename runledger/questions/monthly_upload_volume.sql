SELECT strftime(uploaded_at, '%Y-%m') AS year_month,
       sum(file_size)::DECIMAL(38, 0) AS uploaded_bytes
FROM model_artifact GROUP BY ALL
