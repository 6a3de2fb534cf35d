SELECT * FROM @csv_page_rows
UNION ALL BY NAME
SELECT *, 1 AS field_no, false AS ragged FROM @json_page_rows
