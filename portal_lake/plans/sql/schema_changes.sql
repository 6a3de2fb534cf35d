WITH steps AS (
    SELECT portal, dataset_id, fetch_id, fetched_at, fields,
        lag(fields) OVER (PARTITION BY portal, dataset_id ORDER BY fetched_at, fetch_id) AS earlier
    FROM @good_fetches
    QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT *,
        [field.spark_type FOR field IN earlier IF field.field_name = name][1] AS old_type,
        [field.spark_type FOR field IN fields IF field.field_name = name][1] AS new_type
    FROM (SELECT *, unnest(list_distinct([field.field_name FOR field IN earlier || fields])) AS name FROM steps)
)
SELECT portal, dataset_id, fetch_id, fetched_at, name AS field_name,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change_kind,
    old_type, new_type
FROM compared
WHERE old_type IS DISTINCT FROM new_type
