SELECT portal, dataset_id, field_name,
    (row_number() OVER (PARTITION BY portal, dataset_id, field_name ORDER BY count(*) DESC, cell_value))::INTEGER AS place,
    cell_value AS item, count(*) AS item_count
FROM @record_cells
GROUP BY portal, dataset_id, field_name, cell_value
QUALIFY place <= 20
