-- The latest record of each table name.
SELECT *, count(*) OVER (PARTITION BY catalog_name, schema_name, table_name) - 1 AS superseded
FROM catalog_records
QUALIFY row_number() OVER (
    PARTITION BY catalog_name, schema_name, table_name ORDER BY registered_at DESC, record_id DESC) = 1
