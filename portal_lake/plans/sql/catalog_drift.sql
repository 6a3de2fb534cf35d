WITH compared AS (
    SELECT entry.*, live.portal IS NOT NULL AS is_matched,
        list_filter([
            CASE WHEN entry.title IS DISTINCT FROM live.title THEN 'title' END,
            CASE WHEN entry.description IS DISTINCT FROM live.description THEN 'description' END,
            CASE WHEN entry.license_name IS DISTINCT FROM live.license_name THEN 'license_name' END,
            CASE WHEN entry.pub_date IS DISTINCT FROM live.pub_date THEN 'pub_date' END
        ], lambda name: name IS NOT NULL AND live.portal IS NOT NULL) AS changed_fields
    FROM @registered AS entry
    LEFT JOIN @descriptor_summary AS live USING (table_name, table_path)
)
SELECT catalog_name, schema_name, table_name, record_id, table_path, superseded,
    CASE WHEN NOT is_matched THEN 'orphan' WHEN len(changed_fields) > 0 THEN 'outdated' ELSE 'current' END AS verdict,
    changed_fields
FROM compared
