-- uses: runs, run_stations
SELECT
    run, station_code, nullif(station_name, '') AS station_name, report_date, check_status,
    CASE WHEN isfinite(limit_power) THEN limit_power END AS limit_power,
    CASE WHEN isfinite(resource_value) THEN resource_value END AS resource_value
FROM station_day JOIN run_stations USING (station_code) JOIN runs USING (run)
WHERE check_status = 1 AND report_date BETWEEN today - 60 AND today AND loaded_at <= known_at
