WITH RECURSIVE nodes AS (
    SELECT portal, dataset_id, parent_id, list_sort(list_distinct(field_names)) AS names, [portal, dataset_id] AS node
    FROM @current_descriptors
),
links AS (
    SELECT a.node AS one, b.node AS other FROM nodes AS a JOIN nodes AS b USING (dataset_id)
    UNION SELECT a.node, b.node FROM nodes AS a JOIN nodes AS b USING (names) WHERE len(names) >= 3
    UNION SELECT a.node, b.node FROM nodes AS a JOIN nodes AS b ON a.portal = b.portal AND a.parent_id = b.dataset_id
    UNION SELECT b.node, a.node FROM nodes AS a JOIN nodes AS b ON a.portal = b.portal AND a.parent_id = b.dataset_id
),
reached AS (
    SELECT node, node AS member FROM nodes
    UNION
    SELECT node, other FROM reached JOIN links ON one = member
)
SELECT node[1] AS portal, node[2] AS dataset_id, min(member)[1] AS family_portal, min(member)[2] AS family_dataset_id,
    count(*) AS family_size
FROM reached
GROUP BY node
