-- uses: run_inverter_balances
SELECT
    run, station_code, report_date,
    sum(expected_energy) AS expected_energy, sum(actual_energy) AS actual_energy,
    sum(expected_energy) - sum(actual_energy) AS limit_power
FROM run_inverter_balances
GROUP BY run, station_code, report_date
