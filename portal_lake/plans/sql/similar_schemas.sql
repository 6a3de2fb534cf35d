WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY portal, dataset_id) AS size
    FROM (SELECT DISTINCT portal, dataset_id, lower(field_name) AS name FROM @current_columns WHERE field_name IS NOT NULL)
    QUALIFY size >= 3
)
SELECT a.portal AS portal_a, a.dataset_id AS dataset_id_a, b.portal AS portal_b, b.dataset_id AS dataset_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM names AS a
JOIN names AS b ON a.name = b.name AND (a.portal, a.dataset_id) < (b.portal, b.dataset_id)
GROUP BY a.portal, a.dataset_id, b.portal, b.dataset_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
