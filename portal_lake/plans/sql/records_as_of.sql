SELECT portal, dataset_id, row_id, valid_from AS updated_at, change_id, record_json
FROM @record_history
WHERE valid_from <= TIMESTAMP '2024-03-15' AND coalesce(valid_to > TIMESTAMP '2024-03-15', true)
