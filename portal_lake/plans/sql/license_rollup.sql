SELECT ['both', 'portal', 'license', 'total'][grouping(portal, license_name) + 1] AS grain,
    coalesce(portal, 'ALL') AS portal, coalesce(license_name, 'ALL') AS license_name, count(*) AS dataset_count,
    count(*) FILTER (coalesce(trim(description, ' '), '') = '') AS undescribed,
    count(*) FILTER (pub_date IS NULL) AS undated, max(pub_date) AS newest_pub_date
FROM @current_descriptors AS described
GROUP BY CUBE (described.portal, described.license_name)
