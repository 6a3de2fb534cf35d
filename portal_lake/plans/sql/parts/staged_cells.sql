SELECT dataset_id, object_key, row_no, ordinal, field_name, spark_type,
    cells[list_position(header_names, field_name)] AS cell_value, len(cells) <> len(header_names) AS ragged
FROM @file_verdicts($rows)
JOIN @csv_records USING (object_key)
JOIN @declared($rows) USING (dataset_id)
WHERE verdict = 'accepted' AND row_no > 0
