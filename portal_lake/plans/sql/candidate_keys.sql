WITH sizes AS (SELECT portal, dataset_id, count(DISTINCT row_id) AS records FROM @record_cells GROUP BY ALL),
identifying AS (
    SELECT portal, dataset_id, a.field_name AS field_a, b.field_name AS field_b, records
    FROM @record_cells AS a
    JOIN @record_cells AS b USING (portal, dataset_id, row_id)
    JOIN sizes USING (portal, dataset_id)
    WHERE a.field_name <= b.field_name AND records >= 2
    GROUP BY portal, dataset_id, field_a, field_b, records
    HAVING count(DISTINCT (a.cell_value, b.cell_value)) = records
)
SELECT portal, dataset_id, field_a, field_b, CASE WHEN field_a = field_b THEN 1 ELSE 2 END AS key_size, records
FROM identifying AS pair
WHERE field_a = field_b OR NOT EXISTS (
    SELECT 1 FROM identifying AS single
    WHERE single.portal = pair.portal AND single.dataset_id = pair.dataset_id
        AND single.field_a = single.field_b AND single.field_a IN (pair.field_a, pair.field_b))
