SELECT * FROM @cast_projection
WHERE measure_id IS NOT NULL AND location_code IS NOT NULL AND report_year IS NOT NULL AND data_value IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY measure_id, location_code, report_year)
