SELECT portal, dataset_id, field_name, count(*) AS filled, records - count(*) AS missing,
    count(DISTINCT cell_value) AS distinct_values, min(cell_value) AS smallest, max(cell_value) AS largest,
    max(length(cell_value))::INTEGER AS max_length
FROM @record_cells
JOIN (SELECT portal, dataset_id, count(doc) AS records FROM @parsed(@distinct_records) GROUP BY ALL) USING (portal, dataset_id)
GROUP BY portal, dataset_id, field_name, records
