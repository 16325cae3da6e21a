-- uses: usable_points
SELECT
    db_name, station_code, sensor_code, local_date, point_times, sensor_irradiation,
    logged_irradiation,
    abs((logged_irradiation - sensor_irradiation) / nullif(sensor_irradiation, 0)) AS deviation,
    coalesce(deviation <= 0.05, false) AS agrees
FROM (
    SELECT
        db_name, station_code, sensor_code, local_date, count(DISTINCT point_utc) AS point_times,
        max(qx012_max) / 1000 AS sensor_irradiation
    FROM usable_points
    GROUP BY ALL
) AS measured
JOIN (
    SELECT station_code, report_date AS local_date, max(resource_value) AS logged_irradiation
    FROM station_day
    WHERE check_status = 1 AND isfinite(resource_value)
    GROUP BY ALL
) AS logged USING (station_code, local_date)
