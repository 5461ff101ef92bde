SELECT run_id, parameter_name, value,
       CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(value) AS DECIMAL(38, 18)) END AS number
FROM hyperparameter WHERE data_type IN ('int', 'float')
