WITH records AS (
    SELECT portal, dataset_id, bool_and(doc IS NOT NULL AND is_bad IS NOT true) AS is_sound,
        count(*) FILTER (NOT is_null) AS filled
    FROM @parsed(@distinct_records)
    LEFT JOIN @checked(@declared_record_cells) USING (portal, dataset_id, row_id)
    GROUP BY portal, dataset_id, row_id
)
SELECT portal, dataset_id, 'loaded' AS status, table_path, len(entries)::INTEGER AS column_count,
    count(*) FILTER (is_sound) AS row_count,
    coalesce(sum(len(entries) - filled) FILTER (is_sound), 0)::BIGINT AS null_cells,
    count(*) FILTER (NOT is_sound) AS quarantined_rows
FROM @current_descriptors
LEFT JOIN records USING (portal, dataset_id)
WHERE verdict = 'ok'
GROUP BY ALL
UNION ALL BY NAME
SELECT portal, dataset_id, 'refused' AS status FROM @current_descriptors WHERE verdict <> 'ok'
