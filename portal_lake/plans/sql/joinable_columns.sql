WITH texts AS (
    SELECT DISTINCT dataset_id, field_name, cell_value
    FROM @page_cells
    JOIN @declared(@listed) USING (dataset_id, field_name)
    WHERE spark_type = 'string' AND cell_value <> '' AND NOT ragged
),
sized AS (SELECT *, count(*) OVER (PARTITION BY dataset_id, field_name) AS value_count FROM texts)
SELECT own.dataset_id, own.field_name, other.dataset_id AS other_dataset_id, other.field_name AS other_field_name,
    own.value_count, other.value_count AS other_value_count, count(*) AS shared_values,
    count(*) / own.value_count AS containment
FROM sized AS own
JOIN sized AS other ON own.cell_value = other.cell_value AND own.dataset_id <> other.dataset_id
WHERE own.value_count >= 10
GROUP BY 1, 2, 3, 4, 5, 6
HAVING 5 * count(*) >= 4 * own.value_count
