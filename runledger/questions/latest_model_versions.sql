SELECT DISTINCT ON (model_id) * EXCLUDE (description)
FROM model_version ORDER BY model_id, created_at DESC, version_no DESC
