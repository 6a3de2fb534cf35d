SELECT split_part(object_key, '/', 2) AS dataset_id, try(decode(file_bytes)) AS raw_json
FROM stage_files
WHERE regexp_full_match(object_key, 'stage/[^/]+/metadata\.json')
