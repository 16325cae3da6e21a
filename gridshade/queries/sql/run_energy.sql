-- uses: run_history
SELECT run, station_code, report_date, sum(inverter_actual_power) AS energy, count(*) AS readings
FROM run_history
GROUP BY ALL
