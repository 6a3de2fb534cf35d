SELECT dataset_id, field_name, spark_type,
    CASE WHEN spark_type = 'bigint' THEN long_value END AS long_value,
    CASE WHEN spark_type = 'double' THEN double_value END AS double_value,
    CASE WHEN spark_type = 'timestamp_ntz' THEN time_value END AS time_value,
    CASE WHEN spark_type = 'boolean' THEN flag_value END AS flag_value,
    CASE WHEN spark_type = 'string' THEN cell_value END AS text_value
FROM @checked(@staged_cells(@listed))
WHERE dataset_id IN (SELECT dataset_id FROM @publish_stage WHERE status = 'loaded')
