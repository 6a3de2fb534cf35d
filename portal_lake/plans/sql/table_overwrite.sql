WITH earlier AS (
    SELECT dataset_id, fields, row_count
    FROM @published(@described(@staged_datasets))
    JOIN @described(@staged_datasets) USING (dataset_id)
    WHERE status = 'loaded'
),
refreshed AS (
    SELECT dataset_id, fields, row_count FROM @ingest JOIN @listed USING (dataset_id) WHERE status = 'loaded'
)
SELECT dataset_id,
    CASE WHEN earlier.fields IS NULL THEN 'created' WHEN refreshed.fields IS NULL THEN 'kept' ELSE 'replaced' END AS outcome,
    [field.field_name FOR field IN coalesce(refreshed.fields, earlier.fields)] AS field_names,
    [field.spark_type FOR field IN coalesce(refreshed.fields, earlier.fields)] AS spark_types,
    earlier.row_count AS rows_before,
    coalesce(refreshed.row_count, earlier.row_count) AS row_count
FROM earlier
FULL JOIN refreshed USING (dataset_id)
