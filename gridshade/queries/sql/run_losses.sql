-- uses: run_benchmark_loss, run_capacity_totals, run_tiers
SELECT run, station_code, 'benchmark' AS loss_method, report_date, limit_power
FROM run_benchmark_loss
WHERE limit_power > 0
UNION ALL
SELECT run, station_code, 'capacity', report_date, scaled_energy - actual_energy
FROM run_capacity_totals JOIN run_tiers USING (run, station_code)
WHERE capacity_method AND scaled_energy > actual_energy
