SELECT portal, dataset_id, 'stage/' || dataset_id || '/metadata.json' AS object_key, raw_json, strlen(raw_json) AS size_bytes
FROM @current_descriptors
WHERE portal NOT IN ('', '.', '..') AND dataset_id NOT IN ('', '.', '..') AND NOT contains(portal || dataset_id, '/')
