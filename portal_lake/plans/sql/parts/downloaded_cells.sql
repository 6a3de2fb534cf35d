-- Each data row of the download under each declared column. is_bound tells whether the page has the column.
WITH records AS (
    SELECT dataset_id, page_offset, content_type, csv_rows[1] AS header, unnest(range(1, row_count + 1)) AS row_no,
        unnest(CASE WHEN content_type = 'csv' THEN csv_rows[2:] END) AS cells
    FROM @latest_pages
    WHERE row_count > 0
)
SELECT dataset_id, page_offset, row_no, ordinal, field_name, spark_type,
    content_type = 'json' OR coalesce(list_contains(header, field_name), false) AS is_bound,
    CASE WHEN is_bound THEN coalesce(json_cells.cell_value, cells[list_position(header, field_name)], '') END AS cell_value,
    content_type = 'csv' AND coalesce(len(cells), 0) <> coalesce(len(header), 0) AS ragged,
    content_type = 'csv' AND greatest(len(cells), 1) <> greatest(len(header), 1) AS ragged_when_staged
FROM records
JOIN @declared(@listed) USING (dataset_id)
LEFT JOIN @json_page_rows AS json_cells USING (dataset_id, page_offset, row_no, field_name)
