-- uses: parsed_points
SELECT *, CAST(point_utc + INTERVAL 8 HOUR AS DATE) AS local_date
FROM parsed_points
WHERE db_name <> '_internal' AND ends_with(measurement, '203PT10M')
    AND station_code IS NOT NULL AND point_utc IS NOT NULL
    AND sensor_code IS NOT NULL AND isfinite(qx012_max)
