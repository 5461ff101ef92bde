WITH typed AS (
    SELECT run_id, parameter_name AS name,
           CASE WHEN data_type = 'float' AND isfinite(try_cast(trim(value) AS DOUBLE))
                     AND regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(value) AS DOUBLE) END AS number,
           CASE WHEN data_type = 'int' AND regexp_full_match(value, ' *[+-]?\d+ *')
                THEN try_cast(value AS BIGINT) END AS whole,
           CASE WHEN data_type = 'string' THEN value END AS text,
           CASE WHEN data_type = 'bool' AND lower(value) IN ('true', 'false')
                THEN lower(value) = 'true' END AS flag
    FROM hyperparameter
)
SELECT run_id, max(number) FILTER (name = 'learning_rate') AS learning_rate,
       max(number) FILTER (name = 'dropout') AS dropout,
       max(whole) FILTER (name = 'batch_size') AS batch_size,
       max(whole) FILTER (name = 'epochs') AS epochs,
       max(text) FILTER (name = 'optimizer') AS optimizer,
       max(flag) FILTER (name = 'shuffle') AS shuffle
FROM training_run LEFT JOIN typed USING (run_id)
GROUP BY run_id
