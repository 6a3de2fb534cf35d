WITH lowered AS (
    SELECT * REPLACE (
        lower(catalog_name) AS catalog_name, lower(schema_name) AS schema_name, lower(table_name) AS table_name)
    FROM catalog_records
),
ranked AS (
    SELECT *, count(DISTINCT table_path) OVER name AS paths,
        row_number() OVER (name ORDER BY registered_at DESC, record_id DESC) AS age
    FROM lowered
    WINDOW name AS (PARTITION BY catalog_name, schema_name, table_name)
)
SELECT catalog_name, schema_name, table_name, table_path, paths, count(*) AS registrations,
    min(registered_at) AS first_registered, min(age) = 1 AS is_live
FROM ranked
WHERE paths > 1
GROUP BY ALL
