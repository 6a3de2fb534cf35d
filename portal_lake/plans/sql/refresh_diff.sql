WITH contents AS (
    SELECT dataset_id, list(coalesce(cell_value, '') ORDER BY ordinal) AS content, false AS is_new
    FROM @staged_cells(@listed) WHERE NOT ragged GROUP BY dataset_id, object_key, row_no
    UNION ALL
    SELECT dataset_id, list(coalesce(cell_value, '') ORDER BY ordinal), true
    FROM @downloaded_cells WHERE NOT ragged GROUP BY dataset_id, page_offset, row_no
),
counted AS (
    SELECT dataset_id, count(*) FILTER (NOT is_new) AS in_old, count(*) FILTER (is_new) AS in_new
    FROM contents
    GROUP BY dataset_id, content
)
SELECT dataset_id, coalesce(sum(in_old), 0)::BIGINT AS old_rows, coalesce(sum(in_new), 0)::BIGINT AS new_rows,
    coalesce(sum(least(in_old, in_new)), 0)::BIGINT AS unchanged_rows,
    old_rows - unchanged_rows AS removed_rows, new_rows - unchanged_rows AS added_rows
FROM @listed
LEFT JOIN counted USING (dataset_id)
WHERE verdict = 'ok'
GROUP BY dataset_id
