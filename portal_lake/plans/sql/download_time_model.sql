WITH attempts AS (
    SELECT portal,
        epoch(min(logged_at) FILTER (outcome = 'succeeded') - min(logged_at) FILTER (outcome = 'started')) AS seconds,
        first(rows_done ORDER BY logged_at, log_id) FILTER (outcome = 'succeeded') AS size
    FROM run_log
    WHERE step_name = 'stage'
    GROUP BY portal, dataset_id, run_id, attempt
)
SELECT portal, count(*) AS samples, avg(seconds) AS mean_seconds,
    CASE WHEN count(DISTINCT size) > 1 THEN regr_intercept(seconds, size) END AS base_seconds,
    CASE WHEN count(DISTINCT size) > 1 THEN regr_slope(seconds, size) END AS seconds_per_row
FROM attempts
WHERE seconds BETWEEN 0 AND 3600 AND size IS NOT NULL
GROUP BY portal
