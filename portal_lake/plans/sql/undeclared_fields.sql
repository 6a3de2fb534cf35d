SELECT portal, dataset_id, field_name, count(*) AS cells,
    [name FOR name IN field_names IF lower(name) = lower(field_name)][1] AS declared_as
FROM @record_cells
JOIN (SELECT portal, dataset_id, field_names FROM @current_descriptors) USING (portal, dataset_id)
WHERE NOT list_contains(field_names, field_name)
GROUP BY portal, dataset_id, field_name, field_names
