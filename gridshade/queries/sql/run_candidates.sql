-- uses: run_log, run_energy, run_irradiation
SELECT *, abs((resource_value - today_irradiation) / nullif(today_irradiation, 0)) AS qx_deviation
FROM (
    SELECT
        run, station_code, report_date, coalesce(resource_value, 0) AS resource_value,
        coalesce(energy, 0) AS energy, coalesce(max_qx012 / 1000, 0) AS today_irradiation
    FROM run_log
    LEFT JOIN run_energy USING (run, station_code, report_date)
    LEFT JOIN run_irradiation USING (run, station_code)
    WHERE coalesce(limit_power, 0) = 0
)
