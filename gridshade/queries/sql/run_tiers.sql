-- uses: run_log
SELECT
    run, station_code, count(*) AS curtailed_days,
    CASE WHEN count(*) <= 7 THEN 'light' WHEN count(*) <= 30 THEN 'medium' ELSE 'heavy' END AS tier,
    count(*) = 60 AS capacity_method
FROM run_log
WHERE limit_power <> 0
GROUP BY run, station_code
