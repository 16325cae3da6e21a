-- uses: history_corrections_merge
SELECT
    station_code, report_date, count(*) AS inverters,
    count(*) FILTER (inverter_actual_power > 0) AS producing,
    coalesce(sum(inverter_actual_power) FILTER (inverter_actual_power > 0), 0) AS energy
FROM history_corrections_merge
GROUP BY ALL
