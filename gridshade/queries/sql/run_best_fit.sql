-- uses: run_residuals
SELECT run, station_code, report_date, r_square, power_deviation
FROM run_residuals
WHERE passes_gate
QUALIFY row_number() OVER (
    PARTITION BY run, station_code ORDER BY round(power_deviation, 9), report_date
) = 1
