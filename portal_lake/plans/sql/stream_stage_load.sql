WITH records AS (
    SELECT object_key, bool_or(ragged OR is_bad) AS is_faulty
    FROM @checked(@staged_cells(@listed))
    GROUP BY object_key, row_no
)
SELECT object_key, dataset_id, verdict, count(*) FILTER (NOT is_faulty) AS rows_loaded,
    count(*) FILTER (is_faulty) AS rows_quarantined
FROM @stage_valid_files
LEFT JOIN records USING (object_key)
GROUP BY ALL
