WITH means AS (
    SELECT model_id, version_no,
           (round(sum(f1_score * 10000) / count(*)) / 10000)::DECIMAL(5, 4) AS avg_f1,
           row_number() OVER (
               PARTITION BY model_id
               ORDER BY try_cast(string_split(version_no[2:], '.') AS INTEGER[]), version_no
           ) AS place
    FROM training_run
    SEMI JOIN model_version USING (model_id, version_no)
    JOIN evaluation_metric USING (run_id)
    WHERE status = 'Completed' AND regexp_full_match(version_no, 'v\d{1,9}(\.\d{1,9}){2}')
    GROUP BY model_id, version_no
)
SELECT own.model_id, own.version_no, own.avg_f1,
       first(earlier.version_no ORDER BY earlier.avg_f1 DESC, earlier.place)
           AS best_earlier_version,
       own.avg_f1 - max(earlier.avg_f1) AS f1_vs_best,
       coalesce(f1_vs_best < -0.02, false) AS regressed
FROM means own
LEFT JOIN means earlier ON earlier.model_id = own.model_id AND earlier.place < own.place
GROUP BY 1, 2, 3
