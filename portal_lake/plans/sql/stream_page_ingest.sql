SELECT dataset_id, page_offset, request_id, row_count, count(*) FILTER (cell_value <> '') AS filled_cells
FROM @latest_pages
LEFT JOIN @page_cells USING (dataset_id, page_offset)
WHERE row_count > 0
GROUP BY ALL
