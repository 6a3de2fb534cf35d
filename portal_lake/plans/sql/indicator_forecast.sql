SELECT measure_id, location_code, count(*) AS observations, max(report_year) + 1 AS forecast_year,
    regr_intercept(data_value, report_year) + regr_slope(data_value, report_year) * forecast_year AS forecast_value
FROM @observations
GROUP BY measure_id, location_code
HAVING count(*) >= 3
