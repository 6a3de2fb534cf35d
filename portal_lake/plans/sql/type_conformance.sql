SELECT portal, dataset_id, ordinal, field_name, spark_type, count(row_id) AS cells, count(*) FILTER (is_bad) AS bad_values,
    arg_min(cell_value, row_id) FILTER (is_bad) AS first_bad,
    CASE WHEN bad_values = 0 THEN NULL
        WHEN spark_type = 'bigint' AND bool_and(list_contains(fitting, 'double')) THEN 'double'
        ELSE 'string' END AS suggested_type
FROM @current_columns
LEFT JOIN @checked(@declared_record_cells) USING (portal, dataset_id, ordinal, field_name, spark_type)
WHERE spark_type <> 'string'
GROUP BY portal, dataset_id, ordinal, field_name, spark_type
