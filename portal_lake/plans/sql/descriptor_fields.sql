SELECT portal, dataset_id, member.key AS field_key,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_kind,
    CASE WHEN json_kind IN ('string', 'boolean') THEN member.value ->> '$' END AS text_value,
    CASE WHEN json_kind = 'number' THEN member.value::DOUBLE END AS number_value,
    (CASE json_kind WHEN 'array' THEN json_array_length(member.value)
        WHEN 'object' THEN list_unique(json_keys(member.value)) END)::INTEGER AS member_count
FROM @current_descriptors, json_each(doc) AS member
QUALIFY row_number() OVER (PARTITION BY portal, dataset_id, member.key ORDER BY member.id DESC) = 1
