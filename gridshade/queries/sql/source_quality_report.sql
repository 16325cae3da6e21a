WITH all_rows AS (
    SELECT
        'station_day' AS table_name, [station_code::VARCHAR, report_date::VARCHAR] AS key_parts,
        resource_value AS measure
    FROM station_day
    UNION ALL
    SELECT 'device', [station_code::VARCHAR, device_full_code], device_capacity FROM device
    UNION ALL
    SELECT
        'inverter_day', [station_code::VARCHAR, device_code, report_date::VARCHAR],
        inverter_actual_power
    FROM inverter_day
    UNION ALL
    SELECT
        'inverter_today', [station_code::VARCHAR, device_full_code, data_date::VARCHAR], daily_gen
    FROM inverter_today
    UNION ALL
    SELECT 'irradiance_points', [db_name, measurement, sensor_code, point_time], qx012_max
    FROM irradiance_points
), numbered AS (
    SELECT
        table_name, CASE WHEN isfinite(measure) THEN measure END AS amount,
        list_count(key_parts) = len(key_parts) AS keyed,
        row_number() OVER (PARTITION BY table_name, key_parts) AS occurrence
    FROM all_rows
)
SELECT
    table_name, count(occurrence) AS row_count, count(*) FILTER (NOT keyed) AS null_key_rows,
    count(*) FILTER (keyed AND occurrence = 2) AS repeated_keys,
    count(*) FILTER (keyed AND occurrence > 1) AS surplus_rows,
    count(occurrence) - count(amount) AS missing_values,
    count(*) FILTER (amount = 0) AS zero_values, count(*) FILTER (amount < 0) AS negative_values
FROM unnest(['station_day', 'device', 'inverter_day', 'inverter_today', 'irradiance_points'])
    AS checked (table_name)
LEFT JOIN numbered USING (table_name)
GROUP BY table_name
