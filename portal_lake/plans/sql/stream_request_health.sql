SELECT coalesce(portal, 'unlisted') AS portal, date_trunc('hour', requested_at) AS window_start, count(*) AS requests,
    count(*) FILTER (http_status = 200) AS succeeded,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timed_out,
    count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors,
    avg(elapsed_ms) FILTER (http_status = 200) AS mean_elapsed_ms,
    max(elapsed_ms) FILTER (http_status = 200) AS max_elapsed_ms
FROM (SELECT DISTINCT request_id, dataset_id, requested_at, http_status, elapsed_ms FROM api_pages)
LEFT JOIN datasets USING (dataset_id)
GROUP BY 1, 2
