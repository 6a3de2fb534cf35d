SELECT * FROM @current_columns JOIN @record_cells USING (portal, dataset_id, field_name)
