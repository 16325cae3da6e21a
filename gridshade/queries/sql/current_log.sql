SELECT *
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(limit_power) THEN limit_power END AS limit_power,
        CASE WHEN isfinite(resource_value) THEN resource_value END AS resource_value
    )
    FROM station_day
    WHERE station_code IS NOT NULL AND report_date IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY station_code, report_date
    ORDER BY
        loaded_at DESC, check_status DESC NULLS LAST, limit_power DESC NULLS LAST,
        resource_value DESC NULLS LAST
) = 1
