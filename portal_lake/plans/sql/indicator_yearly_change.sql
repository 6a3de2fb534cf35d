SELECT measure_id, location_code, own.report_year, own.row_id, own.data_value,
    any_value(near.data_value) FILTER (near.report_year = own.report_year - 1) AS previous_value,
    own.data_value / nullif(previous_value, 0) AS change_ratio,
    avg(near.data_value) AS three_year_mean
FROM @observations AS own
JOIN @observations AS near USING (measure_id, location_code)
WHERE own.report_year - near.report_year BETWEEN 0 AND 2
GROUP BY measure_id, location_code, own.report_year, own.row_id, own.data_value
