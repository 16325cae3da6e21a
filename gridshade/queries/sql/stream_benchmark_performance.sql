-- uses: current_live_readings, usable_points
SELECT
    station_code, report_date, benchmark_hours, irradiation,
    CASE WHEN irradiation > 0 THEN benchmark_hours / irradiation END AS performance_ratio
FROM (
    SELECT
        station_code, data_date AS report_date,
        sum(daily_gen) / sum(device_capacity) AS benchmark_hours
    FROM current_live_readings
    SEMI JOIN (
        FROM device WHERE device_type_code IN (201, 206) AND template_machine = 1
    ) AS benchmarks USING (station_code, device_full_code)
    WHERE daily_gen > 0 AND device_capacity > 0
    GROUP BY ALL
) AS produced
JOIN (
    SELECT station_code, local_date AS report_date, max(qx012_max) / 1000 AS irradiation
    FROM usable_points
    GROUP BY ALL
) AS measured USING (station_code, report_date)
