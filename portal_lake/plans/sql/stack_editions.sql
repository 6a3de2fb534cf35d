WITH sound AS (
    SELECT portal, series_title, row_id
    FROM @parsed(@distinct_records)
    JOIN @editions USING (portal, dataset_id)
    WHERE doc IS NOT NULL AND row_id NOT IN (SELECT row_id FROM @checked(@series_cells) WHERE is_bad)
),
filled AS (
    SELECT portal, series_title, column_name, count(*) FILTER (NOT is_null) AS cells
    FROM sound JOIN @checked(@series_cells) USING (portal, row_id)
    GROUP BY ALL
)
SELECT portal, series_title, column_name AS field_name, series_type AS spark_type, editions,
    coalesce(records, 0) AS row_count, coalesce(cells, 0) AS filled_values
FROM @series_columns
LEFT JOIN (SELECT portal, series_title, count(*) AS records FROM sound GROUP BY ALL) USING (portal, series_title)
LEFT JOIN filled USING (portal, series_title, column_name)
