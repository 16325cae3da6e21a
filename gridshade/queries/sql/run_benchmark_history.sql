-- uses: run_history, run_baseline, run_registry
SELECT
    run, station_code, report_date, sum(inverter_actual_power) AS energy,
    coalesce(sum(run_history.device_capacity), 0) AS capacity,
    energy / nullif(capacity, 0) AS benchmark_hours
FROM run_history
JOIN run_baseline USING (run, station_code, report_date)
JOIN run_registry USING (run, station_code, device_full_code)
WHERE template_machine = 1
GROUP BY run, station_code, report_date
