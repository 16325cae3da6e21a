-- uses: run_stations
SELECT
    run, station_code, nullif(device_full_code, '') AS device_full_code, device_type_code,
    template_machine,
    CASE WHEN isfinite(device_capacity) THEN device_capacity END AS device_capacity
FROM device JOIN run_stations USING (station_code)
WHERE device_type_code IN (201, 206)
