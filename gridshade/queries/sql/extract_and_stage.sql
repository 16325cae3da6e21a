-- uses: extract_station_log, extract_inverter_registry, extract_today_readings, daily_irradiation
SELECT 'log' AS dataset, count(*) AS row_count, count(DISTINCT station_code) AS station_count
FROM extract_station_log
UNION ALL
SELECT 'registry', count(*), count(DISTINCT station_code) FROM extract_inverter_registry
UNION ALL
SELECT 'today', count(*), count(DISTINCT station_code) FROM extract_today_readings
UNION ALL
SELECT 'irradiation', count(*), count(DISTINCT station_code) FROM daily_irradiation
UNION ALL
SELECT 'history', count(*), count(DISTINCT station_code) FROM inverter_day
WHERE report_date BETWEEN DATE '2023-12-01' AND DATE '2024-01-29'
