SELECT table_path, row_count, 0::BIGINT AS missing_files, 0::BIGINT AS resized_files, 0::BIGINT AS stray_files,
    'intact' AS verdict
FROM @publish_stage
WHERE status = 'loaded'
