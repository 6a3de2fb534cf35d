SELECT object_key, dataset_id, field_names, header.cells AS header_names,
    CASE WHEN try(decode(file_bytes)) IS NOT NULL
        THEN len([name FOR name IN field_names IF list_contains(header.cells, name)])::INTEGER END AS declared_found,
    CASE WHEN declared_found IS NULL THEN 'not_utf8' WHEN declared_found = 0 THEN 'no_declared_column'
        ELSE 'accepted' END AS verdict
FROM @stage_list
JOIN stage_files USING (object_key)
JOIN (SELECT dataset_id, field_names FROM $rows WHERE verdict = 'ok') USING (dataset_id)
LEFT JOIN (SELECT * FROM @csv_records WHERE row_no = 0) AS header USING (object_key)
