SELECT *
FROM (
    SELECT
        station_code, device_code, report_date,
        CASE WHEN isfinite(device_capacity) THEN device_capacity END AS device_capacity,
        CASE WHEN isfinite(inverter_actual_power) THEN inverter_actual_power END
            AS inverter_actual_power,
        timezone('UTC', loaded_at) AS loaded_at
    FROM inverter_day
    WHERE station_code IS NOT NULL AND device_code IS NOT NULL AND report_date IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY station_code, device_code, report_date
    ORDER BY loaded_at DESC, inverter_actual_power DESC NULLS LAST, device_capacity DESC NULLS LAST
) = 1
