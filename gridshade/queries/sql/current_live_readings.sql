SELECT *
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(device_capacity) THEN device_capacity END AS device_capacity,
        CASE WHEN isfinite(daily_gen) THEN daily_gen END AS daily_gen
    )
    FROM inverter_today
    WHERE station_code IS NOT NULL AND device_full_code IS NOT NULL AND data_date IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY station_code, device_full_code, data_date
    ORDER BY loaded_at DESC, daily_gen DESC NULLS LAST, device_capacity DESC NULLS LAST
) = 1
