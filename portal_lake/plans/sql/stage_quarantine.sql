SELECT DISTINCT dataset_id, object_key, row_no,
    CASE WHEN ragged THEN '' ELSE field_name END AS field_name,
    CASE WHEN ragged THEN 'ragged' ELSE 'bad_value' END AS reason,
    CASE WHEN NOT ragged THEN spark_type END AS spark_type,
    CASE WHEN NOT ragged THEN cell_value END AS cell_value
FROM @checked(@staged_cells(@listed))
WHERE ragged OR is_bad
