WITH judged AS (
    SELECT *, NOT CASE data_type
        WHEN 'int' THEN
            regexp_full_match(value, ' *[+-]?\d+ *') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'float' THEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        WHEN 'bool' THEN lower(value) IN ('true', 'false')
        ELSE data_type = 'string'
    END AS is_bad
    FROM hyperparameter
)
SELECT parameter_name, data_type, count(*) AS settings, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (is_bad) AS bad_values, min(value) FILTER (is_bad) AS first_bad_value,
       row_number() OVER (PARTITION BY parameter_name ORDER BY count(*) DESC, data_type) = 1
           AS is_usual_type
FROM judged
GROUP BY parameter_name, data_type
