-- uses: runs
SELECT
    run, station_code, nullif(device_code, '') AS device_full_code, report_date,
    CASE WHEN isfinite(device_capacity) THEN device_capacity END AS device_capacity,
    inverter_actual_power
FROM inverter_day
JOIN runs ON report_date BETWEEN today - 60 AND today - 1 AND loaded_at <= known_at
WHERE station_code IS NOT NULL AND isfinite(inverter_actual_power) AND inverter_actual_power > 0
