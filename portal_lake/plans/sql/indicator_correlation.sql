SELECT report_year, a.measure_id AS measure_a, b.measure_id AS measure_b, count(*) AS locations,
    CASE WHEN count(DISTINCT a.data_value) > 1 AND count(DISTINCT b.data_value) > 1
        THEN corr(a.data_value, b.data_value) END AS correlation
FROM @observations AS a
JOIN @observations AS b USING (location_code, report_year)
WHERE a.measure_id < b.measure_id
GROUP BY report_year, measure_a, measure_b
HAVING count(*) >= 3
