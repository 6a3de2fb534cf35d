SELECT coalesce(report_year::VARCHAR, 'none') AS year_label,
    count(*) FILTER (released_at IS NULL OR released_at < TIMESTAMP '2023-01-01') AS rows_before,
    count(*) AS row_count, row_count > rows_before AS rewritten
FROM @cast_projection
GROUP BY report_year
