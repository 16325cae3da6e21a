-- uses: inverter_daily_yield
WITH predicted AS (
    SELECT
        station_code, report_date, energy,
        capacity * benchmark_hours
            * avg(own_hours) OVER other_days / avg(benchmark_hours) OVER other_days AS prediction
    FROM inverter_daily_yield
    WHERE inverter_role = 'ordinary' AND NOT curtailed AND benchmark_hours IS NOT NULL
    WINDOW other_days AS (
        PARTITION BY station_code, device_code
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
), errors AS (
    SELECT station_code, report_date, (sum(prediction) - sum(energy)) / sum(energy) AS miss
    FROM predicted
    WHERE prediction IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_code, count(*) AS tested_days, avg(miss) AS mean_error,
    avg(abs(miss)) AS mean_abs_error, max(abs(miss)) AS worst_abs_error
FROM errors
GROUP BY ALL
