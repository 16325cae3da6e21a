-- uses: usable_points
SELECT
    db_name, station_code, sensor_code, local_date,
    max(qx012_max) AS max_qx012, max(point_utc) AS last_point_utc
FROM usable_points
GROUP BY ALL
