WITH finished AS (
    SELECT portal, dataset_id, min(logged_at) AS started_at
    FROM run_log
    GROUP BY portal, dataset_id, run_id
    HAVING bool_or(step_name = 'register' AND outcome = 'succeeded')
)
SELECT portal, dataset_id,
    CASE WHEN regexp_full_match((doc -> '$.rowsUpdatedAt')::VARCHAR, '-?[0-9]+')
        AND TRY_CAST(doc ->> '$.rowsUpdatedAt' AS BIGINT) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp((doc ->> '$.rowsUpdatedAt')::BIGINT * 1000000) END AS rows_updated_at,
    last_ingest,
    CASE WHEN last_ingest IS NULL THEN 'new'
        WHEN rows_updated_at IS NULL OR rows_updated_at > last_ingest THEN 'reload' ELSE 'skip' END AS action
FROM @current_descriptors
LEFT JOIN (SELECT portal, dataset_id, max(started_at) AS last_ingest FROM finished GROUP BY ALL) USING (portal, dataset_id)
