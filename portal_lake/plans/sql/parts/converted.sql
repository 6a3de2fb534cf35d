-- Adds cell_value as each stored type, whether it is missing, and the types for which it is not bad.
WITH stripped AS (SELECT *, trim(cell_value, ' ') AS bare FROM $rows),
attempts AS (
    SELECT *,
        coalesce(bare IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), true) AS is_missing,
        CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN TRY_CAST(bare AS BIGINT) END AS long_value,
        CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(bare AS DOUBLE)) THEN TRY_CAST(bare AS DOUBLE) END AS double_value,
        CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            AND bare >= '0001' THEN TRY_CAST(bare AS TIMESTAMP) END AS time_value,
        CASE WHEN lower(bare) IN ('true', '1') THEN true WHEN lower(bare) IN ('false', '0') THEN false END AS flag_value
    FROM stripped
)
SELECT *, [
    CASE WHEN is_missing OR long_value IS NOT NULL THEN 'bigint' END,
    CASE WHEN is_missing OR double_value IS NOT NULL THEN 'double' END,
    CASE WHEN is_missing OR time_value IS NOT NULL THEN 'timestamp_ntz' END,
    CASE WHEN is_missing OR flag_value IS NOT NULL THEN 'boolean' END,
    'string'] AS fitting
FROM attempts
