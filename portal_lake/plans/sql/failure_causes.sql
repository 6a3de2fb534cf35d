WITH failures AS (
    SELECT portal, dataset_id, run_id, step_name, min(logged_at) AS first_at, max(logged_at) AS last_at,
        regexp_replace(
            regexp_replace(trim(split_part(coalesce(error_text, ''), chr(10), 1), ' '), '"[^"]*"', '"?"', 'g'),
            '[0-9]+', '#', 'g') AS cause
    FROM run_log
    WHERE outcome = 'failed'
    GROUP BY ALL
)
SELECT portal, step_name, cause, count(*) AS runs,
    count(*) FILTER (EXISTS (
        FROM run_log AS later
        WHERE (later.portal, later.dataset_id, later.run_id, later.step_name)
                = (failures.portal, failures.dataset_id, failures.run_id, failures.step_name)
            AND outcome = 'succeeded' AND logged_at >= last_at
    )) AS recovered,
    count(DISTINCT dataset_id) AS datasets, min(first_at) AS first_seen, max(last_at) AS last_seen
FROM failures
GROUP BY portal, step_name, cause
