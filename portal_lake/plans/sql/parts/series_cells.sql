SELECT portal, dataset_id, row_id, column_name, series_type AS spark_type, cell_value
FROM (SELECT portal, dataset_id, field_name, lower(field_name) AS column_name FROM @current_columns)
JOIN @editions USING (portal, dataset_id)
JOIN @series_columns USING (portal, series_title, column_name)
JOIN @record_cells USING (portal, dataset_id, field_name)
