WITH tiers AS (
    SELECT
        station_code, as_of_date, count(*) AS curtailed_days,
        CASE WHEN count(*) <= 7 THEN 'light' WHEN count(*) <= 30 THEN 'medium' ELSE 'heavy' END
            AS tier
    FROM station_day
    JOIN (SELECT DATE '2023-12-31' + CAST(range AS INTEGER) AS as_of_date FROM range(31)) AS dates
        ON report_date BETWEEN as_of_date - 60 AND as_of_date
    WHERE station_code IS NOT NULL AND check_status = 1
        AND isfinite(limit_power) AND limit_power <> 0
    GROUP BY station_code, as_of_date
)
SELECT tiers.*, earlier.tier AS previous_tier
FROM tiers
LEFT JOIN tiers AS earlier
    ON earlier.station_code = tiers.station_code AND earlier.as_of_date = tiers.as_of_date - 1
WHERE tiers.as_of_date >= DATE '2024-01-01'
