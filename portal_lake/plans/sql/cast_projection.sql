WITH typed AS (
    SELECT row_id,
        any_value(long_value) FILTER (spark_type = 'bigint') AS report_year,
        any_value(double_value) FILTER (spark_type = 'double') AS data_value,
        any_value(time_value) FILTER (spark_type = 'timestamp_ntz') AS released_at,
        any_value(flag_value) FILTER (spark_type = 'boolean') AS is_final
    FROM @checked(@indicator_cells)
    GROUP BY row_id
    HAVING NOT bool_or(is_bad)
)
SELECT indicator_rows.* REPLACE (
    typed.report_year AS report_year, typed.data_value AS data_value,
    typed.released_at AS released_at, typed.is_final AS is_final)
FROM indicator_rows
JOIN typed USING (row_id)
