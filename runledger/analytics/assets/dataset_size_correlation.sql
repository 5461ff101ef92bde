WITH sizes AS (
    SELECT run_id, sum(num_rows) AS size
    FROM dataset_used JOIN dataset_version USING (dataset_id, version_no)
    WHERE split_type = 'Train' AND num_rows > 0
    GROUP BY run_id
), finals AS (
    SELECT run_id, arg_max(f1_score, snapshot_id) AS score FROM evaluation_metric GROUP BY run_id
), ranked AS (
    SELECT problem_type, size, score,
           (rank() OVER by_size + count(*) OVER by_size) / 2 AS size_rank,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank
    FROM training_run JOIN model USING (model_id) JOIN sizes USING (run_id)
    JOIN finals USING (run_id)
    WHERE status = 'Completed'
    WINDOW by_size AS (PARTITION BY problem_type ORDER BY size),
           by_score AS (PARTITION BY problem_type ORDER BY score)
), figures AS (
    SELECT problem_type, count(*) AS runs, corr(score, log10(size)) AS pearson,
           regr_slope(score, log10(size)) AS slope, corr(score_rank, size_rank) AS spearman,
           count(DISTINCT size) > 1 AND count(DISTINCT score) > 1 AS varies
    FROM ranked GROUP BY problem_type
)
SELECT problem_type, runs, if(varies, pearson, NULL) AS pearson, if(varies, slope, NULL) AS slope,
       if(varies, spearman, NULL) AS spearman
FROM figures
