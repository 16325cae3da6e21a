-- uses: history_corrections_merge
SELECT
    station_code, device_code, min(report_date) AS valid_from,
    lead(min(report_date)) OVER (PARTITION BY station_code, device_code ORDER BY min(report_date))
        AS valid_to,
    device_capacity, count(*) AS readings
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY station_code, device_code ORDER BY report_date)
            - row_number() OVER (
                PARTITION BY station_code, device_code, device_capacity ORDER BY report_date
            ) AS island
    FROM history_corrections_merge
    WHERE device_capacity > 0
)
GROUP BY station_code, device_code, device_capacity, island
