WITH registered AS (
    SELECT
        station_code, device_full_code, count(*) AS entries, max(template_machine) AS flag,
        max(device_capacity) FILTER (isfinite(device_capacity)) AS registry_capacity
    FROM device
    WHERE device_type_code IN (201, 206)
    GROUP BY ALL
), reporting AS (
    SELECT
        station_code, device_full_code, count(*) AS readings,
        max(device_capacity) FILTER (isfinite(device_capacity)) AS reading_capacity
    FROM inverter_today
    WHERE data_date = DATE '2024-01-30'
    GROUP BY ALL
)
SELECT
    station_code, device_full_code,
    CASE
        WHEN entries IS NULL THEN 'unregistered'
        WHEN readings IS NULL THEN 'silent'
        WHEN entries > 1 THEN 'registered_twice'
        WHEN flag IS NULL OR flag NOT IN (0, 1) THEN 'no_role'
        WHEN coalesce(registry_capacity, 0) <= 0 OR coalesce(reading_capacity, 0) <= 0
            THEN 'no_capacity'
        WHEN registry_capacity <> reading_capacity THEN 'capacity_differs'
    END AS finding,
    coalesce(entries, 0) AS registry_rows, coalesce(readings, 0) AS reading_rows,
    registry_capacity, reading_capacity
FROM registered FULL JOIN reporting USING (station_code, device_full_code)
WHERE station_code IS NOT NULL AND device_full_code IS NOT NULL AND finding IS NOT NULL
