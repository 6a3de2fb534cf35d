SELECT portal, series_title, lower(field_name) AS column_name, count(*) AS editions,
    CASE WHEN count(DISTINCT spark_type) = 1 THEN min(spark_type)
        WHEN bool_and(spark_type IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS series_type
FROM (SELECT portal, series_title, unnest(entries, recursive := true) FROM @editions)
GROUP BY portal, series_title, column_name
