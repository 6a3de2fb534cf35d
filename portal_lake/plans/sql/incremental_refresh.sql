SELECT portal, dataset_id, row_id, updated_at, change_id, record_json FROM @row_versions WHERE age = 1 AND NOT is_deleted
