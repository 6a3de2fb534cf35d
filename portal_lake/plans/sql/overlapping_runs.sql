WITH runs AS (
    SELECT portal, dataset_id, run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at
    FROM run_log
    GROUP BY ALL
)
SELECT later.*, earlier.run_id AS earlier_run_id,
    (epoch_us(least(later.ended_at, earlier.ended_at)) - epoch_us(later.started_at)) // 1000 AS overlap_ms
FROM runs AS later
JOIN runs AS earlier USING (portal, dataset_id)
WHERE (earlier.started_at, earlier.run_id) < (later.started_at, later.run_id) AND later.started_at < earlier.ended_at
QUALIFY row_number() OVER (
    PARTITION BY portal, dataset_id, later.run_id ORDER BY earlier.ended_at DESC, earlier.run_id DESC) = 1
