-- uses: history_corrections_merge
WITH roles AS (
    SELECT
        station_code, device_full_code AS device_code,
        CASE WHEN bool_or(template_machine = 1) THEN 'benchmark'
            WHEN bool_or(template_machine = 0) THEN 'ordinary' END AS known_role
    FROM device
    WHERE device_type_code IN (201, 206)
    GROUP BY ALL
), logged AS (
    SELECT
        station_code, report_date,
        bool_or(coalesce(isfinite(limit_power) AND limit_power <> 0, false)) AS curtailed,
        max(resource_value) FILTER (resource_value > 0 AND resource_value <= 12) AS irradiation
    FROM station_day
    WHERE check_status = 1
    GROUP BY ALL
), produced AS (
    SELECT
        station_code, device_code, report_date,
        inverter_actual_power AS energy, device_capacity AS capacity
    FROM history_corrections_merge
    WHERE inverter_actual_power > 0 AND device_capacity > 0
)
SELECT
    station_code, device_code, report_date, energy, capacity, energy / capacity AS own_hours,
    coalesce(known_role, 'unknown') AS inverter_role,
    sum(energy) FILTER (known_role = 'benchmark') OVER same_day
        / sum(capacity) FILTER (known_role = 'benchmark') OVER same_day AS benchmark_hours,
    curtailed, irradiation
FROM produced
LEFT JOIN roles USING (station_code, device_code)
LEFT JOIN logged USING (station_code, report_date)
WINDOW same_day AS (PARTITION BY station_code, report_date)
