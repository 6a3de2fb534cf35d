SELECT walks.portal, walks.dataset_id, count(DISTINCT source_id) AS changed_sources, count(DISTINCT change_id) AS changes,
    max(updated_at) AS latest_change, min(depth) AS nearest_depth
FROM @ancestors AS walks
JOIN record_changes ON record_changes.portal = walks.portal AND record_changes.dataset_id = source_id
GROUP BY ALL
