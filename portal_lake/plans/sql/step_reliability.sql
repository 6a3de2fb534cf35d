WITH steps AS (
    SELECT portal, step_name, list(outcome) AS outcomes, max(attempt) AS attempts
    FROM run_log
    GROUP BY portal, dataset_id, run_id, step_name
)
SELECT portal, step_name, count(*) AS runs,
    count(*) FILTER (list_contains(outcomes, 'succeeded')) AS succeeded,
    count(*) FILTER (list_contains(outcomes, 'failed') AND NOT list_contains(outcomes, 'succeeded')) AS failed,
    count(*) FILTER (NOT list_has_any(outcomes, ['succeeded', 'failed'])) AS unfinished,
    count(*) FILTER (attempts > 1) AS retried
FROM steps
GROUP BY ALL
