SELECT
    station_code, min(report_date) AS first_date, max(report_date) AS last_date,
    count(*) AS episode_days, sum(loss) AS reported_loss
FROM (
    SELECT
        station_code, report_date, max(abs(limit_power)) AS loss,
        report_date - CAST(
            row_number() OVER (PARTITION BY station_code ORDER BY report_date) AS INTEGER
        ) AS island
    FROM station_day
    WHERE station_code IS NOT NULL AND report_date IS NOT NULL AND check_status = 1
        AND isfinite(limit_power) AND limit_power <> 0
    GROUP BY station_code, report_date
)
GROUP BY station_code, island
