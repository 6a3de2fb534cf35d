SELECT row_number() OVER (ORDER BY report_year DESC NULLS LAST, location_name NULLS LAST, row_id) AS row_no,
    row_id, report_year, location_code, location_name, measure_id, data_value, value_unit, source_note
FROM @cast_projection
WHERE starts_with(upper(source_note), 'TABLE 12')
