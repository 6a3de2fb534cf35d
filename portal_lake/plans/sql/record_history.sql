SELECT portal, dataset_id, row_id, updated_at AS valid_from,
    lag(updated_at) OVER (PARTITION BY portal, dataset_id, row_id ORDER BY age) AS valid_to, change_id, record_json
FROM @row_versions
QUALIFY NOT is_deleted AND valid_to IS DISTINCT FROM valid_from
