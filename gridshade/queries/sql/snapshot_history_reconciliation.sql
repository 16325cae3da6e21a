-- uses: history_corrections_merge, current_live_readings
WITH history AS (
    SELECT station_code, device_code, report_date, inverter_actual_power, true AS in_history
    FROM history_corrections_merge
), live AS (
    SELECT
        station_code, device_full_code AS device_code, data_date AS report_date, daily_gen,
        true AS in_live
    FROM current_live_readings
)
SELECT
    station_code, report_date,
    count(*) FILTER (in_live IS NULL) AS only_history,
    count(*) FILTER (in_history IS NULL) AS only_live,
    count(*) FILTER (
        in_history AND in_live AND inverter_actual_power IS NOT DISTINCT FROM daily_gen
    ) AS agreeing,
    count(*) FILTER (
        in_history AND in_live AND inverter_actual_power IS DISTINCT FROM daily_gen
    ) AS differing,
    coalesce(sum(inverter_actual_power) FILTER (inverter_actual_power > 0), 0) AS history_energy,
    coalesce(sum(daily_gen) FILTER (daily_gen > 0), 0) AS live_energy
FROM history FULL JOIN live USING (station_code, device_code, report_date)
WHERE report_date IN (SELECT report_date FROM history INTERSECT SELECT report_date FROM live)
GROUP BY ALL
