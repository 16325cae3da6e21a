-- uses: current_log
SELECT
    station_code, count(*) AS curtailed_days,
    CASE WHEN count(*) <= 7 THEN 'light' WHEN count(*) <= 30 THEN 'medium' ELSE 'heavy' END AS tier
FROM current_log
WHERE report_date BETWEEN DATE '2023-12-01' AND DATE '2024-01-30'
    AND check_status = 1 AND limit_power <> 0
GROUP BY station_code
