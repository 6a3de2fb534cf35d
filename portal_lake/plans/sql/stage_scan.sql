SELECT dataset_id, object_key, row_no, field_name, cell_value, ragged FROM @staged_cells(@listed)
