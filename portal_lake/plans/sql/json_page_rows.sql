WITH records AS (
    SELECT dataset_id, page_offset, unnest(json_extract(body, '$[*]')) AS record,
        unnest(range(1, row_count + 1))::INTEGER AS row_no
    FROM @latest_pages
    WHERE content_type = 'json' AND row_count > 0
)
SELECT dataset_id, page_offset, row_no, member.key AS field_name, member.value ->> '$' AS cell_value
FROM records, json_each(record) AS member
QUALIFY row_number() OVER (PARTITION BY dataset_id, page_offset, row_no, member.key ORDER BY member.id DESC) = 1
