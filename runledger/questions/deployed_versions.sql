SELECT model_id, version_no, algorithm, status FROM model_version
WHERE [model_id, version_no] IN (SELECT [model_id, version_number] FROM deployment)
