SELECT portal, dataset_id, fetch_id, table_name, title, description, table_path, license_name, pub_date
FROM @current_descriptors
