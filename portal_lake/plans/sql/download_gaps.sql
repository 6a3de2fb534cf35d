WITH uncovered AS (
    SELECT dataset_id, unnest(range(max(page_offset))) AS row_offset FROM api_pages GROUP BY dataset_id
    EXCEPT
    SELECT dataset_id, unnest(range(page_offset, page_offset + row_count)) FROM @latest_pages
),
gaps AS (
    SELECT dataset_id, min(row_offset) AS gap_start, count(*) AS missing_rows
    FROM (SELECT *, row_offset - row_number() OVER (PARTITION BY dataset_id ORDER BY row_offset) AS run FROM uncovered)
    GROUP BY dataset_id, run
)
SELECT *, (
    SELECT count(DISTINCT request_id) FROM api_pages
    WHERE api_pages.dataset_id = gaps.dataset_id AND page_offset >= gap_start AND page_offset < gap_start + missing_rows
) AS requests
FROM gaps
