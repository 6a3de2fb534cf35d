SELECT dataset_id, field_name, stored_type AS spark_type, cell_value, ragged
FROM @stage_scan
JOIN @overridden_columns USING (dataset_id, field_name)
