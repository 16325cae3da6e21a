-- uses: run_history, run_baseline, run_registry, run_benchmark_history
SELECT
    run, station_code, device_full_code, report_date,
    inverter_actual_power / nullif(run_history.device_capacity, 0) AS own_hours, benchmark_hours
FROM run_history
JOIN run_baseline USING (run, station_code, report_date)
JOIN run_registry USING (run, station_code, device_full_code)
LEFT JOIN run_benchmark_history USING (run, station_code, report_date)
WHERE template_machine = 0
