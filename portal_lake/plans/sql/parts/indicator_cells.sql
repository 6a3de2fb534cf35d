SELECT row_id, unnest(['bigint', 'double', 'timestamp_ntz', 'boolean']) AS spark_type,
    unnest([report_year, data_value, released_at, is_final]) AS cell_value
FROM indicator_rows
