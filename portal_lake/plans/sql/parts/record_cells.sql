SELECT portal, dataset_id, row_id, member.key AS field_name, member.value ->> '$' AS cell_value
FROM @parsed(@distinct_records), json_each(doc) AS member
QUALIFY row_number() OVER (PARTITION BY row_id, member.key ORDER BY member.id DESC) = 1 AND cell_value IS NOT NULL
