SELECT dataset_id, doc IS NOT NULL AS readable, doc ->> '$.id' AS descriptor_id, doc ->> '$.name' AS title,
    CASE WHEN json_type(doc, '$.columns') = 'ARRAY' THEN json_array_length(doc, '$.columns')::INTEGER END AS column_count,
    CASE WHEN readable THEN raw_json END AS raw_json
FROM @parsed(@staged_descriptors)
