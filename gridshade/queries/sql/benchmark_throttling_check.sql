-- uses: inverter_daily_yield
SELECT
    station_code, device_code,
    count(*) FILTER (curtailed) AS curtailed_days, count(*) FILTER (NOT curtailed) AS free_days,
    median(own_hours / irradiation) FILTER (curtailed) AS curtailed_performance,
    median(own_hours / irradiation) FILTER (NOT curtailed) AS free_performance,
    curtailed_performance / free_performance AS retained_share
FROM inverter_daily_yield
WHERE inverter_role = 'benchmark' AND irradiation IS NOT NULL
GROUP BY station_code, device_code
HAVING curtailed_days > 0 AND free_days > 0
