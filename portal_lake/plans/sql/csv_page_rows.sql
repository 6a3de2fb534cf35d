WITH records AS (
    SELECT dataset_id, page_offset, csv_rows[1] AS header, unnest(csv_rows[2:]) AS cells,
        unnest(range(1, row_count + 1))::INTEGER AS row_no
    FROM @latest_pages
    WHERE content_type = 'csv' AND row_count > 0
)
SELECT dataset_id, page_offset, row_no, place::INTEGER AS field_no, header[place] AS field_name,
    cells[place] AS cell_value, coalesce(len(cells), 0) <> len(header) AS ragged
FROM (SELECT *, generate_subscripts(header, 1) AS place FROM records)
