-- Each dataset with itself and everything above it, each once, whether or not that has a descriptor.
WITH RECURSIVE walks AS (
    SELECT portal, dataset_id, dataset_id AS source_id, 0 AS depth, [dataset_id] AS seen FROM @current_descriptors
    UNION ALL
    SELECT walks.portal, walks.dataset_id, step.parent_id, depth + 1, seen || [step.parent_id]
    FROM walks
    JOIN @current_descriptors AS step ON step.portal = walks.portal AND step.dataset_id = source_id
    WHERE NOT list_contains(seen, step.parent_id)
)
SELECT * EXCLUDE (seen) FROM walks
