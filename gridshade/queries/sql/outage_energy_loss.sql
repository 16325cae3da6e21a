-- uses: folded_history
WITH inverter_day AS (
    FROM folded_history
), readings AS (
    SELECT station_code, device_code, report_date, inverter_actual_power AS energy, device_capacity
    FROM (${history_corrections_merge})
    WHERE inverter_actual_power > 0 AND device_capacity > 0
), levels AS (
    SELECT station_code, report_date, median(energy / device_capacity) AS level
    FROM readings
    GROUP BY ALL
)
SELECT
    station_code, device_code, first_date, last_date,
    (
        SELECT median(energy / level)
        FROM readings r JOIN levels USING (station_code, report_date)
        WHERE r.station_code = s.station_code AND r.device_code = s.device_code
            AND report_date BETWEEN first_date - 60 AND first_date - 1
    ) * (
        SELECT coalesce(sum(level), 0)
        FROM levels l
        WHERE l.station_code = s.station_code AND report_date BETWEEN first_date AND last_date
    ) AS lost_energy,
    (
        SELECT min(order_id)
        FROM work_orders o
        WHERE o.station_code = s.station_code AND upper(trim(o.device_code, ' ')) = s.device_code
            AND fault_kind = 'outage' AND opened_on BETWEEN first_date AND last_date + 3
    ) AS order_id
FROM (${inverter_outage_spells}) s
