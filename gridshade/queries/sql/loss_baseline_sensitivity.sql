-- uses: baseline_days, ordinary_hours_history, benchmark_hours_today, benchmark_loss
WITH trials AS (
    SELECT DISTINCT station_code, report_date AS left_out FROM baseline_days
), ratios AS (
    SELECT
        station_code, left_out, device_full_code,
        avg(own_hours) / nullif(avg(benchmark_hours), 0) AS hours_ratio
    FROM ordinary_hours_history JOIN trials USING (station_code)
    WHERE report_date <> left_out
    GROUP BY ALL
), expected AS (
    SELECT
        station_code, left_out, device_full_code,
        hours_ratio * benchmark_hours * device_capacity AS expected_energy
    FROM ratios
    JOIN run_registry USING (station_code, device_full_code)
    LEFT JOIN benchmark_hours_today USING (station_code)
    WHERE run = 'today'
), recomputed AS (
    SELECT
        station_code, left_out,
        coalesce(sum(expected_energy), 0) - coalesce(sum(daily_gen), 0) AS trial_loss
    FROM run_readings
    JOIN run_registry USING (run, station_code, device_full_code)
    JOIN trials USING (station_code)
    LEFT JOIN expected USING (station_code, left_out, device_full_code)
    WHERE run = 'today' AND template_machine = 0
    GROUP BY ALL
)
SELECT
    station_code, count(*) AS baseline_dates, limit_power,
    min(trial_loss) AS lowest_loss, max(trial_loss) AS highest_loss
FROM recomputed JOIN benchmark_loss USING (station_code)
GROUP BY ALL
HAVING count(*) >= 2
