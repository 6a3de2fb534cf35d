SELECT portal, dataset_id, row_id,
    CASE WHEN change_id IS NULL THEN 'kept' WHEN is_deleted THEN 'deleted'
        WHEN bool_or(change_id IS NULL) OVER versions THEN 'updated' ELSE 'inserted' END AS outcome,
    updated_at, CASE WHEN NOT is_deleted THEN record_json END AS record_json
FROM @row_versions
WINDOW versions AS (PARTITION BY portal, dataset_id, row_id)
QUALIFY age = 1 AND count(change_id) OVER versions > 0
