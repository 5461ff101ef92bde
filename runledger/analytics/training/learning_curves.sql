SELECT run_id, snapshot_id, row_number() OVER so_far AS position, f1_score,
       f1_score - lag(f1_score) OVER so_far AS f1_change,
       max(f1_score) OVER so_far AS best_f1_so_far,
       (round(sum(validation_loss * 10000) OVER recent / count(*) OVER recent) / 10000)
           ::DECIMAL(10, 4) AS smoothed_loss
FROM evaluation_metric
WINDOW so_far AS (PARTITION BY run_id ORDER BY snapshot_id),
       recent AS (PARTITION BY run_id ORDER BY snapshot_id ROWS 4 PRECEDING)
