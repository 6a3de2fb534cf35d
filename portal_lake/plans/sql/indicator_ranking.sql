SELECT measure_id, report_year, location_code, location_name, data_value,
    (rank() OVER (peers ORDER BY data_value DESC))::INTEGER AS place, count(*) OVER peers AS ranked
FROM @observations
WINDOW peers AS (PARTITION BY measure_id, report_year)
QUALIFY place <= 10
