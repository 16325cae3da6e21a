-- uses: run_candidates, run_lines
SELECT
    run, station_code, report_date, energy, qx_deviation, r_square,
    intercept + slope * resource_value AS predict_power,
    abs((predict_power - energy) / nullif(energy, 0)) AS power_deviation,
    coalesce(r_square > 0.9 AND power_deviation <= 0.05 AND qx_deviation <= 0.05, false)
        AS passes_gate
FROM run_candidates JOIN run_lines USING (run, station_code)
