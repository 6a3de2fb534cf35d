SELECT object_key, split_part(object_key, '/', 2) AS dataset_id, split_part(object_key, '/', 3) AS file_name,
    octet_length(file_bytes) AS size_bytes,
    count(*) OVER (PARTITION BY dataset_id) AS dataset_files,
    (sum(size_bytes) OVER (PARTITION BY dataset_id))::BIGINT AS dataset_bytes
FROM stage_files
WHERE regexp_full_match(object_key, 'stage/[^/]+/[^/]*\.csv') AND octet_length(file_bytes) > 0
