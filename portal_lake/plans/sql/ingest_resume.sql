SELECT dataset_id, status,
    count(*) FILTER (requested_at < TIMESTAMP '2024-03-30 12:00:00') AS pages_kept,
    count(*) FILTER (requested_at >= TIMESTAMP '2024-03-30 12:00:00') AS pages_added,
    row_count, null_cells
FROM @ingest
LEFT JOIN (SELECT dataset_id, requested_at FROM @latest_pages WHERE row_count > 0) USING (dataset_id)
WHERE status <> 'refused'
GROUP BY ALL
