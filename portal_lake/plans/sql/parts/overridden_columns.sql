SELECT dataset_id, field_name, spark_type AS derived_type,
    coalesce([
        chosen.spark_type FOR chosen IN type_overrides
        IF chosen.field_name = field_name
            AND chosen.spark_type IN ('bigint', 'double', 'timestamp_ntz', 'boolean', 'string')
    ][-1], spark_type) AS stored_type
FROM @declared(@listed)
JOIN datasets USING (dataset_id)
