-- uses: history_days
SELECT
    cache_date, count(report_date) AS row_count, count(DISTINCT station_code) AS station_count,
    coalesce(sum(inverter_actual_power) FILTER (isfinite(inverter_actual_power)), 0) AS energy,
    CASE WHEN cache_date < DATE '2023-12-01' + 30 THEN 1 ELSE 2 END AS attempt
FROM history_days LEFT JOIN inverter_day ON report_date = cache_date
GROUP BY cache_date
