-- uses: inverter_daily_yield
WITH calendar AS (
    SELECT station_code, DATE '2023-11-01' + days::INTEGER AS report_date
    FROM (SELECT DISTINCT station_code FROM station_day WHERE station_code IS NOT NULL),
        range(90) AS period(days)
), logged AS (
    SELECT station_code, report_date, max(resource_value) AS by_log
    FROM station_day
    WHERE check_status = 1 AND resource_value > 0 AND resource_value <= 12
    GROUP BY ALL
), mast_readings AS (
    SELECT station_code, report_date, CASE WHEN isfinite(daily_total) THEN daily_total END AS total
    FROM equipment_day e
    WHERE EXISTS (
        FROM device d
        WHERE d.station_code = e.station_code AND device_full_code = device_code
            AND device_type_code = 203
    )
    QUALIFY row_number() OVER (
        PARTITION BY station_code, device_code, report_date
        ORDER BY loaded_at DESC, total DESC NULLS LAST
    ) = 1
), masts AS (
    SELECT station_code, report_date, median(total) AS by_mast
    FROM mast_readings
    WHERE total > 0 AND total <= 12
    GROUP BY ALL
), scaled AS (
    SELECT *, benchmark_hours * median(coalesce(by_log, by_mast) / benchmark_hours)
        OVER (PARTITION BY station_code) AS product
    FROM calendar
    LEFT JOIN logged USING (station_code, report_date)
    LEFT JOIN masts USING (station_code, report_date)
    LEFT JOIN (SELECT DISTINCT station_code, report_date, benchmark_hours FROM inverter_daily_yield)
        USING (station_code, report_date)
)
SELECT
    station_code, report_date,
    coalesce(by_log, by_mast, CASE WHEN product > 0 AND product <= 12 THEN product END)
        AS irradiation,
    CASE WHEN by_log IS NOT NULL THEN 'log' WHEN by_mast IS NOT NULL THEN 'mast'
        WHEN irradiation IS NOT NULL THEN 'benchmark' ELSE 'none' END AS origin
FROM scaled
