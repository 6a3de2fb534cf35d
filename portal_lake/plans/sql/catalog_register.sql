SELECT catalog_name, schema_name, table_name, title, description, table_path, license_name, pub_date, 'kept' AS action
FROM @registered
ANTI JOIN @catalog_entries USING (catalog_name, schema_name, table_name, table_path)
UNION ALL
SELECT *, 'updated'
FROM @catalog_entries
SEMI JOIN @registered USING (catalog_name, schema_name, table_name, table_path)
UNION ALL
SELECT *, 'inserted'
FROM @catalog_entries
ANTI JOIN @registered USING (catalog_name, schema_name, table_name)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY table_path) = 1
