WITH contents AS (
    SELECT dataset_id, page_offset, row_no, list_sort(list(DISTINCT [field_name, cell_value])) AS content
    FROM @page_cells
    WHERE field_name <> '' AND cell_value <> ''
    GROUP BY ALL
)
SELECT dataset_id, page_offset, row_no, first_value(page_offset) OVER alike AS first_offset,
    first_value(row_no) OVER alike AS first_row_no, count(*) OVER (PARTITION BY dataset_id, content) AS copies
FROM contents
WINDOW alike AS (PARTITION BY dataset_id, content ORDER BY page_offset, row_no)
QUALIFY row_number() OVER alike > 1
