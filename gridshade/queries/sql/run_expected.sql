-- uses: run_ordinary_history, run_registry, run_benchmark_today
SELECT
    run, station_code, device_full_code, hours_ratio,
    hours_ratio * benchmark_hours * device_capacity AS expected_energy
FROM (
    SELECT
        run, station_code, device_full_code,
        avg(own_hours) / nullif(avg(benchmark_hours), 0) AS hours_ratio
    FROM run_ordinary_history
    GROUP BY ALL
) AS ratios
JOIN run_registry USING (run, station_code, device_full_code)
LEFT JOIN run_benchmark_today USING (run, station_code)
