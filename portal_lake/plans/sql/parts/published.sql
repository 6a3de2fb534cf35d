-- The outcome of publishing the stage under the given descriptors.
WITH files AS (
    SELECT dataset_id, count(*) FILTER (verdict = 'accepted') AS used, count(*) FILTER (verdict <> 'accepted') AS rejected
    FROM @file_verdicts($rows)
    GROUP BY ALL
),
cells AS (
    SELECT dataset_id, count(*) FILTER (ragged AND ordinal = 1) AS ragged, count(*) FILTER (is_bad AND NOT ragged) AS bad,
        count(*) FILTER (ordinal = 1) AS records, count(*) FILTER (is_null) AS nulls
    FROM @checked(@staged_cells($rows))
    GROUP BY dataset_id
)
SELECT dataset_id,
    CASE WHEN verdict <> 'ok' THEN 'refused' WHEN ragged + bad > 0 THEN 'failed' ELSE 'loaded' END AS status,
    CASE WHEN verdict = 'ok' THEN coalesce(used, 0) END AS files_used,
    CASE WHEN verdict = 'ok' THEN coalesce(rejected, 0) END AS files_rejected,
    CASE WHEN verdict = 'ok' THEN coalesce(ragged, 0) END AS ragged_rows,
    CASE WHEN verdict = 'ok' THEN coalesce(bad, 0) END AS bad_values,
    CASE WHEN status = 'loaded' THEN table_path END AS table_path,
    CASE WHEN status = 'loaded' THEN coalesce(records, 0) END AS row_count,
    CASE WHEN status = 'loaded' THEN coalesce(nulls, 0) END AS null_cells
FROM $rows
LEFT JOIN files USING (dataset_id)
LEFT JOIN cells USING (dataset_id)
