SELECT portal, dataset_id, ordinal, field_name, source_type, spark_type,
    CASE spark_type WHEN 'bigint' THEN 'INTEGER' WHEN 'double' THEN 'FLOAT' WHEN 'timestamp_ntz' THEN 'TIMESTAMP'
        WHEN 'boolean' THEN 'BOOLEAN' ELSE 'VARCHAR' END AS sql_type
FROM @current_columns
