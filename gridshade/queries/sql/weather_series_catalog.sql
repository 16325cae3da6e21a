-- uses: parsed_points
SELECT
    db_name, measurement, station_code,
    CASE
        WHEN db_name = '_internal' THEN 'system'
        WHEN NOT ends_with(measurement, '203PT10M') THEN 'other'
        WHEN station_code IS NULL THEN 'bad_name'
        WHEN count(*) FILTER (recent) = 0 THEN 'empty'
        WHEN count(*) FILTER (recent AND isfinite(qx012_max)) = 0 THEN 'no_field'
        ELSE 'used'
    END AS status,
    count(*) FILTER (recent) AS recent_points,
    count(DISTINCT sensor_code) FILTER (recent) AS sensors
FROM (
    SELECT *, point_utc > '2024-01-29 12:00:00' AND point_utc <= '2024-01-30 12:00:00' AS recent
    FROM parsed_points
)
GROUP BY db_name, measurement, station_code
