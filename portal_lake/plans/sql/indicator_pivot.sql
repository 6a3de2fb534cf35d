SELECT location_code, report_year, measures,
    held['M01'] AS m01, held['M02'] AS m02, held['M03'] AS m03, held['M04'] AS m04,
    held['M05'] AS m05, held['M06'] AS m06, held['M07'] AS m07, held['M08'] AS m08,
    held['M09'] AS m09, held['M10'] AS m10, held['M11'] AS m11, held['M12'] AS m12
FROM (
    SELECT location_code, report_year, count(*) AS measures, map_from_entries(list((measure_id, data_value))) AS held
    FROM @observations
    GROUP BY ALL
)
