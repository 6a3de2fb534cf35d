SELECT dataset_id, min(object_key) AS first_file, header_names, count(*) AS files,
    [name FOR name IN field_names IF NOT list_contains(header_names, name)] AS missing_fields,
    list_filter(header_names, lambda name, place:
        list_position(header_names, name) = place AND NOT list_contains(field_names, name)) AS extra_fields,
    list_filter(header_names, lambda name, place:
        list_position(header_names, name) = place AND list_contains(field_names, name))
        <> [name FOR name IN field_names IF list_contains(header_names, name)] AS reordered
FROM @file_verdicts(@listed)
WHERE verdict = 'accepted'
GROUP BY dataset_id, header_names, field_names
