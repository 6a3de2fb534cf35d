WITH ends AS (
    SELECT walks.portal, walks.dataset_id, source_id AS root_id, depth,
        CASE WHEN source.parent_id IS NULL THEN 'rooted' ELSE 'dangling' END AS lineage
    FROM @ancestors AS walks
    JOIN @current_descriptors AS source ON source.portal = walks.portal AND source.dataset_id = source_id
    ANTI JOIN @current_descriptors AS parent ON parent.portal = source.portal AND parent.dataset_id = source.parent_id
)
SELECT portal, dataset_id, parent_id, coalesce(lineage, 'loop') AS lineage, root_id, depth
FROM @current_descriptors
LEFT JOIN ends USING (portal, dataset_id)
