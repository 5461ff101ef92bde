SELECT run_id, max(greatest(precision_score - recall, recall - precision_score)) AS widest_gap
FROM evaluation_metric GROUP BY run_id
