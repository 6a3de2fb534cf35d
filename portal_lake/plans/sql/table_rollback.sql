WITH earlier AS (
    SELECT dataset_id, fields, row_count, null_cells, (
        SELECT coalesce(sum(length(cell_value)), 0)::BIGINT FROM @staged_cells(@described(@staged_datasets)) AS cells
        WHERE cells.dataset_id = tables.dataset_id AND spark_type = 'string'
    ) AS text_chars
    FROM @published(@described(@staged_datasets)) AS tables
    JOIN @described(@staged_datasets) USING (dataset_id)
    WHERE status = 'loaded'
),
refreshed AS (
    SELECT dataset_id, fields, row_count, null_cells, (
        SELECT coalesce(sum(length(cell_value)), 0)::BIGINT FROM @downloaded_cells AS cells
        WHERE cells.dataset_id = tables.dataset_id AND spark_type = 'string'
    ) AS text_chars
    FROM @ingest AS tables
    JOIN @listed USING (dataset_id)
    WHERE status = 'loaded'
)
SELECT dataset_id,
    CASE WHEN earlier.fields IS NULL THEN 'no_earlier' WHEN refreshed.fields IS NULL THEN 'not_refreshed'
        ELSE 'restored' END AS outcome,
    [field.field_name FOR field IN coalesce(earlier.fields, refreshed.fields)] AS field_names,
    [field.spark_type FOR field IN coalesce(earlier.fields, refreshed.fields)] AS spark_types,
    coalesce(earlier.row_count, refreshed.row_count) AS row_count,
    coalesce(earlier.null_cells, refreshed.null_cells) AS null_cells,
    coalesce(earlier.text_chars, refreshed.text_chars) AS text_chars,
    CASE WHEN outcome = 'restored' THEN refreshed.row_count END AS rows_undone
FROM earlier
FULL JOIN refreshed USING (dataset_id)
