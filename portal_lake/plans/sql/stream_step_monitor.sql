WITH lines AS (
    SELECT *, min(logged_at) FILTER (outcome = 'started')
        OVER (PARTITION BY portal, dataset_id, run_id, step_name, attempt) AS started_at,
        outcome IN ('succeeded', 'failed') AND logged_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR AS is_end
    FROM run_log
)
SELECT portal, dataset_id, run_id, step_name, attempt, started_at,
    coalesce(first(outcome ORDER BY logged_at, log_id) FILTER (is_end), 'stalled') AS outcome,
    (epoch_us(min(logged_at) FILTER (is_end)) - epoch_us(started_at)) // 1000 AS elapsed_ms
FROM lines
WHERE started_at IS NOT NULL
GROUP BY portal, dataset_id, run_id, step_name, attempt, started_at
