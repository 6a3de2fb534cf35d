SELECT portal, dataset_id, len(fields)::INTEGER AS column_count, field_names,
    [field.spark_type FOR field IN fields] AS spark_types, coalesce(cast_text, '') AS cast_text
FROM @current_descriptors
LEFT JOIN (
    SELECT portal, dataset_id,
        string_agg('CAST(' || field_name || ' AS ' || sql_type || ') AS ' || field_name, ', ' ORDER BY ordinal) AS cast_text
    FROM @column_types
    GROUP BY ALL
) USING (portal, dataset_id)
