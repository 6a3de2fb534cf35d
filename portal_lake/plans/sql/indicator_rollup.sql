SELECT measure_id, coalesce(report_year::VARCHAR, 'ALL') AS year_label, count(*) AS observations,
    count(DISTINCT location_code) AS locations, avg(data_value) AS mean_value, min(data_value) AS min_value,
    median(data_value) AS median_value, max(data_value) AS max_value
FROM @observations
GROUP BY measure_id, ROLLUP (report_year)
