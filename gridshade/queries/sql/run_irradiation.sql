-- uses: runs, usable_points
SELECT run, db_name, station_code, sensor_code, local_date, max(qx012_max) AS max_qx012
FROM usable_points JOIN runs ON local_date = today AND point_utc <= now AND loaded_at <= known_at
GROUP BY ALL
