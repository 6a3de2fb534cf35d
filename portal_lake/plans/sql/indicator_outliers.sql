SELECT row_id, measure_id, location_code, report_year, data_value,
    median(data_value) OVER series AS series_median, mad(data_value) OVER series AS series_mad,
    0.6745 * (data_value - series_median) / series_mad AS score
FROM @observations
WINDOW series AS (PARTITION BY measure_id, location_code)
QUALIFY count(*) OVER series >= 5 AND series_mad > 0 AND abs(score) > 3.5
