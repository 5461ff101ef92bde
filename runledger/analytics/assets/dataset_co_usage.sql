WITH uses AS (
    SELECT run_id, dataset_id, count(*) OVER (PARTITION BY dataset_id) AS runs
    FROM (SELECT DISTINCT run_id, dataset_id FROM dataset_used)
)
SELECT a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, count(*) AS shared_runs,
       a.runs AS runs_a, b.runs AS runs_b, shared_runs / (runs_a + runs_b - shared_runs) AS jaccard
FROM uses a JOIN uses b ON a.run_id = b.run_id AND a.dataset_id < b.dataset_id
GROUP BY dataset_a, dataset_b, runs_a, runs_b
