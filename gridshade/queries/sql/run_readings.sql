-- uses: runs
SELECT
    run, data_date AS report_date, station_code, nullif(device_full_code, '') AS device_full_code,
    nullif(station_name, '') AS station_name, nullif(device_name, '') AS device_name,
    CASE WHEN isfinite(device_capacity) THEN device_capacity END AS device_capacity,
    CASE WHEN isfinite(daily_gen) THEN daily_gen END AS daily_gen
FROM inverter_today JOIN runs ON data_date = today AND loaded_at <= known_at
