WITH json_text AS (
    SELECT dataset_id, page_offset, sum(length(cell_value)) AS json_chars FROM @downloaded_cells GROUP BY ALL
)
SELECT
    printf('stage/%s/PART-%03d.csv', dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY page_offset) - 1)
        AS object_key,
    dataset_id, page_offset, row_count,
    (CASE WHEN content_type = 'json' THEN json_chars
        ELSE coalesce(list_sum([length(cell) FOR cell IN flatten(csv_rows[2:])]), 0) END)::BIGINT AS text_chars
FROM @latest_pages
JOIN @complete_downloads USING (dataset_id)
JOIN json_text USING (dataset_id, page_offset)
