SELECT portal, dataset_id, coalesce(license_name, 'Unknown') AS license_name, 'stage/' || dataset_id || '/' AS stage_path,
    replace(dataset_id, '-', '_') AS table_name, title AS table_description,
    'delta/' || portal || '/' || dataset_id AS table_path, count(*) OVER dataset AS loads,
    logged_at AS published_at, rows_done AS row_count
FROM @loads
LEFT JOIN @current_descriptors USING (portal, dataset_id)
WINDOW dataset AS (PARTITION BY portal, dataset_id)
QUALIFY row_number() OVER (dataset ORDER BY logged_at DESC, log_id DESC) = 1
