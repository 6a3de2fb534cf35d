SELECT portal, dataset_id, title, description, license_name, pub_date, table_name,
    'stage/' || dataset_id || '/' AS stage_path, table_path
FROM @current_descriptors
