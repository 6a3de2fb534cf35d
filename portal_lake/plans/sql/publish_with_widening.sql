WITH widened_columns AS (
    SELECT dataset_id, field_name,
        CASE WHEN spark_type = 'bigint' AND count(double_value) = count(*) THEN 'double' ELSE 'string' END AS wider
    FROM @converted(@stage_quarantine)
    WHERE reason = 'bad_value'
    GROUP BY dataset_id, field_name, spark_type
),
widened AS (
    SELECT dataset_id, list(field_name ORDER BY field_name) AS names, list(wider ORDER BY field_name) AS types
    FROM widened_columns
    GROUP BY dataset_id
),
records AS (SELECT dataset_id, count(DISTINCT (object_key, row_no)) AS records FROM @stage_scan GROUP BY dataset_id)
SELECT dataset_id,
    CASE WHEN ragged_rows = 0 THEN 'loaded' WHEN ragged_rows > 0 THEN 'failed' ELSE 'refused' END AS status,
    coalesce(names, []) AS widened_fields, coalesce(types, []) AS widened_types,
    CASE WHEN ragged_rows = 0 THEN coalesce(records, 0) END AS row_count
FROM @publish_stage
LEFT JOIN widened USING (dataset_id)
LEFT JOIN records USING (dataset_id)
