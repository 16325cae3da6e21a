-- uses: history_corrections_merge
WITH up AS (
    SELECT station_code, device_code, report_date, true AS is_up
    FROM history_corrections_merge
    WHERE inverter_actual_power > 0
), timeline AS (
    SELECT
        station_code, device_code, report_date, is_up, last_up,
        count(is_up) OVER (PARTITION BY station_code, device_code ORDER BY report_date) AS ups
    FROM (SELECT DISTINCT station_code, report_date FROM up) AS active
    JOIN (
        SELECT station_code, device_code, max(report_date) AS last_up FROM up GROUP BY ALL
    ) AS inverters USING (station_code)
    LEFT JOIN up USING (station_code, device_code, report_date)
)
SELECT
    station_code, device_code, min(report_date) AS first_date, max(report_date) AS last_date,
    count(*) AS outage_days, min(report_date) > last_up AS ongoing
FROM timeline
WHERE is_up IS NULL AND ups > 0
GROUP BY station_code, device_code, ups, last_up
