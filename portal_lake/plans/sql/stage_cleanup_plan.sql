WITH folders AS (
    SELECT split_part(object_key, '/', 2) AS dataset_id, count(*) AS files,
        sum(octet_length(file_bytes))::BIGINT AS total_bytes, max(modified_at) AS last_modified
    FROM stage_files
    WHERE regexp_matches(object_key, '^stage/[^/]+/')
    GROUP BY ALL
)
SELECT *,
    CASE WHEN dataset_id IN (SELECT dataset_id FROM datasets) THEN 'keep'
        WHEN last_modified + INTERVAL 720 HOURS < (SELECT max(modified_at) FROM stage_files) THEN 'delete'
        ELSE 'wait' END AS action
FROM folders
