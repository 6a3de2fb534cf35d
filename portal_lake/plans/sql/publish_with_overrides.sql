WITH counted AS (
    SELECT dataset_id, field_name, derived_type, stored_type,
        count(*) FILTER (is_bad AND NOT ragged) AS bad_values,
        count(*) FILTER (is_bad OR ragged) AS faults,
        count(*) FILTER (NOT is_null) AS filled
    FROM @overridden_columns
    LEFT JOIN @checked(@overridden_cells) USING (dataset_id, field_name)
    GROUP BY ALL
)
SELECT dataset_id, field_name, derived_type, stored_type, bad_values,
    CASE WHEN sum(faults) OVER (PARTITION BY dataset_id) > 0 THEN 'failed' ELSE 'loaded' END AS status,
    CASE WHEN status = 'loaded' THEN filled END AS filled_values
FROM counted
