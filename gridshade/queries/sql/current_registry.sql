SELECT *
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(device_capacity) THEN device_capacity END AS device_capacity
    )
    FROM device
    WHERE station_code IS NOT NULL AND device_full_code IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY station_code, device_full_code
    ORDER BY
        template_machine DESC NULLS LAST, device_capacity DESC NULLS LAST,
        device_type_code DESC NULLS LAST
) = 1
