-- uses: usable_points
SELECT 'any' AS db_name, measurement, point_time, 'any' AS sensor_code, qx012_max, loaded_at
FROM usable_points
