SELECT model_id, version_no,
       count_if(status = 'Failed') / nullif(count_if(status = 'Completed'), 0)
           AS failures_per_success
FROM training_run GROUP BY ALL
