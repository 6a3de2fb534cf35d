-- The last successful response per offset; row_count is null if it is unreadable.
WITH answered AS (
    SELECT *, CASE WHEN content_type = 'json' THEN TRY_CAST(json_body AS JSON) END AS body
    FROM api_pages
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY dataset_id, page_offset ORDER BY request_id DESC) = 1
)
SELECT *,
    CASE
        WHEN content_type = 'csv' AND csv_rows IS NOT NULL THEN len(csv_rows[2:])
        WHEN json_type(body) = 'ARRAY' AND len([kind FOR kind IN json_type(body, '$[*]') IF kind <> 'OBJECT']) = 0
            THEN json_array_length(body)::BIGINT
    END AS row_count
FROM answered
