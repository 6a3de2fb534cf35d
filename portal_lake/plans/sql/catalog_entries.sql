SELECT 'PublicHealth' AS catalog_name, 'sdoh' AS schema_name, table_name, title, description, table_path, license_name, pub_date
FROM @current_descriptors
SEMI JOIN @loads USING (portal, dataset_id)
