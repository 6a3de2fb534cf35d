WITH accepted AS (
    SELECT * FROM @checked(@downloaded_cells) QUALIFY bool_or(is_bound) OVER (PARTITION BY dataset_id, page_offset)
),
totals AS (
    SELECT dataset_id, bool_or(ragged_when_staged OR is_bad) AS has_fault,
        count(*) FILTER (ordinal = 1) AS records, count(*) FILTER (is_null) AS nulls
    FROM accepted
    GROUP BY dataset_id
),
outcomes AS (
    SELECT *,
        CASE WHEN verdict <> 'ok' THEN 'refused'
            WHEN dataset_id NOT IN (SELECT dataset_id FROM @complete_downloads) THEN 'incomplete'
            WHEN has_fault THEN 'failed' ELSE 'loaded' END AS status
    FROM @listed
    LEFT JOIN totals USING (dataset_id)
)
SELECT *
FROM (SELECT dataset_id, status FROM outcomes)
LEFT JOIN (
    SELECT dataset_id, coalesce(catalog_name, 'PublicHealth') AS catalog_name, coalesce(schema_name, 'sdoh') AS schema_name,
        table_name, table_path, title, license_name, pub_date, coalesce(records, 0) AS row_count,
        coalesce(nulls, 0) AS null_cells
    FROM outcomes
    WHERE status = 'loaded'
) USING (dataset_id)
