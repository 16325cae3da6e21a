-- uses: runs
SELECT DISTINCT run, station_code
FROM station_day JOIN runs ON report_date BETWEEN today - 60 AND today AND loaded_at <= known_at
WHERE station_code IS NOT NULL AND isfinite(limit_power) AND limit_power <> 0
