SELECT portal, dataset_id, field_name, count(*) FILTER (NOT is_missing) AS usable_values,
    CASE WHEN usable_values = 0 OR bool_or(regexp_full_match(bare, '0[0-9]+')) THEN 'string'
        WHEN count(long_value) = usable_values THEN 'bigint'
        WHEN count(double_value) = usable_values THEN 'double'
        WHEN count(flag_value) = usable_values THEN 'boolean'
        WHEN count(time_value) = usable_values THEN 'timestamp_ntz'
        ELSE 'string' END AS inferred_type
FROM @converted(@record_cells)
GROUP BY portal, dataset_id, field_name
