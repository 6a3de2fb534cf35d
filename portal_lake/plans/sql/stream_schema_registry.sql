WITH schemas AS (
    SELECT *,
        coalesce(array_to_string([field.field_name || ' ' || field.spark_type FOR field IN fields], ', '), '')
            AS schema_text,
        fetch_id IN (SELECT fetch_id FROM @current_descriptors) AS is_latest
    FROM @good_fetches
)
SELECT portal, dataset_id, schema_text, count(*) AS fetches, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, bool_or(is_latest) AS is_current
FROM schemas
GROUP BY ALL
