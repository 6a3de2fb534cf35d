SELECT portal, dataset_id, fetch_id, fetched_at, title, raw_json, fetches, bad_fetches
FROM (
    SELECT portal, dataset_id, count(*) AS fetches, count(*) FILTER (verdict IN ('not_json', 'wrong_id')) AS bad_fetches
    FROM @descriptor_validation
    GROUP BY ALL
)
LEFT JOIN @current_descriptors USING (portal, dataset_id)
