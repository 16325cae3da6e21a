-- uses: inverter_daily_yield
SELECT
    station_code, device_code, free_days, hours_ratio,
    hours_ratio / median(hours_ratio) OVER (PARTITION BY station_code) AS peer_ratio, daily_trend
FROM (
    SELECT
        station_code, device_code, count(*) AS free_days,
        avg(own_hours) / avg(benchmark_hours) AS hours_ratio,
        CASE WHEN count(*) > 1
            THEN regr_slope(own_hours / benchmark_hours, report_date - DATE '2024-01-01')
        END AS daily_trend
    FROM inverter_daily_yield
    WHERE inverter_role = 'ordinary' AND NOT curtailed AND benchmark_hours IS NOT NULL
    GROUP BY station_code, device_code
)
