SELECT portal, dataset_id, ordinal, field_name, sample_size, spark_type = 'bigint' AS is_integer
FROM @current_columns
WHERE source_type = 'number'
