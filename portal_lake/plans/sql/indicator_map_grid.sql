WITH points AS (
    SELECT *, [TRY_CAST(number AS DOUBLE) FOR number IN string_split(geolocation[8:-2], ' ')] AS coordinates
    FROM @observations
    WHERE regexp_full_match(geolocation, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
)
SELECT measure_id, report_year, floor(coordinates[1])::INTEGER AS cell_lon, floor(coordinates[2])::INTEGER AS cell_lat,
    count(*) AS locations, avg(data_value) AS mean_value
FROM points
WHERE coordinates[1] BETWEEN -180 AND 180 AND coordinates[2] BETWEEN -90 AND 90
GROUP BY ALL
