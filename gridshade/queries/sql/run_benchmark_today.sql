-- uses: run_readings, run_registry
SELECT
    run, station_code, coalesce(sum(daily_gen), 0) AS energy,
    coalesce(sum(run_readings.device_capacity), 0) AS capacity,
    energy / nullif(capacity, 0) AS benchmark_hours
FROM run_readings JOIN run_registry USING (run, station_code, device_full_code)
WHERE template_machine = 1
GROUP BY run, station_code
