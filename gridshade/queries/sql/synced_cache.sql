-- uses: checked_lines, history_cache_plan
SELECT cache_date, station_code, device_code, report_date, device_capacity, inverter_actual_power
FROM checked_lines JOIN history_cache_plan USING (cache_date)
WHERE good AND cache_action = 'keep'
UNION ALL
SELECT cache_date, station_code, device_code, report_date, device_capacity, inverter_actual_power
FROM inverter_day JOIN history_cache_plan ON report_date = cache_date
WHERE cache_action = 'fetch'
