WITH devices AS (
    SELECT
        station_code, upper(trim(device_full_code, ' ')) AS code,
        min(device_type_code) AS device_type_code
    FROM device
    WHERE station_code IS NOT NULL AND device_full_code IS NOT NULL AND device_type_code IS NOT NULL
    GROUP BY ALL
), confirmed AS (
    SELECT
        station_code, upper(trim(device_code, ' ')) AS code, opened_on,
        least(closed_on, DATE '2024-01-30') AS last_day,
        coalesce(closed_on > DATE '2024-01-30', true) AS is_open
    FROM work_orders
    WHERE status = 'confirmed' AND opened_on BETWEEN DATE '2023-11-01' AND DATE '2024-01-30'
        AND coalesce(closed_on >= opened_on, true)
), beginnings AS (
    SELECT DISTINCT station_code, code, opened_on AS first_day
    FROM confirmed a
    WHERE NOT EXISTS (
        FROM confirmed b
        WHERE a.station_code = b.station_code AND a.code = b.code
            AND b.opened_on < a.opened_on AND b.last_day >= a.opened_on
    )
), faults AS (
    SELECT c.station_code, c.code, max(last_day) - first_day + 1 AS days, bool_or(is_open) AS is_open
    FROM confirmed c ASOF JOIN beginnings b
        ON c.station_code = b.station_code AND c.code = b.code AND opened_on >= first_day
    GROUP BY c.station_code, c.code, first_day
)
SELECT
    device_type_code, count(DISTINCT (station_code, code)) AS devices, count(days) AS incidents,
    count(*) FILTER (is_open) AS open_incidents,
    CAST(coalesce(sum(days), 0) AS BIGINT) AS fault_days,
    avg(days) FILTER (NOT is_open) AS mean_repair_days,
    (91 * count(DISTINCT (station_code, code)) - fault_days) / nullif(incidents, 0)
        AS days_between_faults
FROM devices LEFT JOIN faults USING (station_code, code)
GROUP BY device_type_code
