WITH last_runs AS (
    SELECT portal, dataset_id, run_id, coalesce(list(step_name) FILTER (outcome = 'succeeded'), []) AS done
    FROM run_log
    GROUP BY portal, dataset_id, run_id
    QUALIFY row_number() OVER (PARTITION BY portal, dataset_id ORDER BY min(logged_at) DESC, run_id DESC) = 1
),
stopped AS (
    SELECT *, [step FOR step IN ['describe', 'stage', 'publish', 'register'] IF NOT list_contains(done, step)][1] AS step_name
    FROM last_runs
)
SELECT portal, dataset_id, run_id, step_name AS resume_step, count(*) FILTER (outcome = 'failed') AS failures,
    last(error_text ORDER BY logged_at, log_id) FILTER (outcome = 'failed') AS last_error,
    step_name = 'publish' AND count(log_id) > 0 AS table_at_risk
FROM stopped
LEFT JOIN @log_lines USING (portal, dataset_id, run_id, step_name)
WHERE step_name IS NOT NULL
GROUP BY portal, dataset_id, run_id, step_name
