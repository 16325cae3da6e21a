-- uses: usable_points
SELECT
    db_name, station_code, sensor_code, point_utc, point_utc + INTERVAL 8 HOUR AS local_time,
    local_date, qx012_max
FROM usable_points
