-- Adds whether each cell_value is bad for its spark_type, and whether it is stored as null.
SELECT *,
    NOT list_contains(fitting, spark_type) AS is_bad,
    CASE WHEN spark_type = 'string' THEN cell_value IS NULL ELSE is_missing END AS is_null
FROM @converted($rows)
