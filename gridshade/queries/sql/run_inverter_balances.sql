-- uses: run_readings, run_registry, run_expected
SELECT
    run, station_code, report_date, device_full_code,
    coalesce(sum(expected_energy), 0) AS expected_energy,
    coalesce(sum(daily_gen), 0) AS actual_energy
FROM run_readings
JOIN run_registry USING (run, station_code, device_full_code)
LEFT JOIN run_expected USING (run, station_code, device_full_code)
WHERE template_machine = 0
GROUP BY ALL
