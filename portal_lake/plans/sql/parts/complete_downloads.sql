SELECT dataset_id
FROM (SELECT dataset_id, page_offset FROM api_pages)
LEFT JOIN @latest_pages USING (dataset_id, page_offset)
WHERE dataset_id IN (SELECT dataset_id FROM @listed WHERE verdict = 'ok')
GROUP BY dataset_id
HAVING count(row_count) = count(*)
