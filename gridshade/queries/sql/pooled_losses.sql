-- uses: benchmark_loss, capacity_loss_pooled
SELECT station_code, 'benchmark' AS loss_method, report_date, limit_power
FROM benchmark_loss
WHERE limit_power > 0
UNION ALL
SELECT station_code, 'capacity', report_date, limit_power
FROM capacity_loss_pooled
-- A station of benchmarks only breaks even, but for floating-point noise.
WHERE limit_power > 1e-13 * abs(actual_energy)
