-- uses: run_inverter_balances, expected_generation
WITH inverters AS (
    SELECT
        station_code, actual_energy, expected_energy - actual_energy AS loss,
        CASE WHEN predicted IS NULL THEN 'unpredicted'
            WHEN actual_energy > 0 THEN 'throttled' ELSE 'outage' END AS cause
    FROM run_inverter_balances
    LEFT JOIN (
        SELECT DISTINCT station_code, device_full_code, true AS predicted
        FROM expected_generation
        WHERE expected_energy IS NOT NULL
    ) AS predictions USING (station_code, device_full_code)
    WHERE run = 'today'
)
SELECT
    station_code, sum(loss) AS limit_power,
    coalesce(sum(loss) FILTER (cause = 'throttled'), 0) AS throttled_loss,
    coalesce(sum(loss) FILTER (cause = 'outage'), 0) AS outage_loss,
    coalesce(sum(actual_energy) FILTER (cause = 'unpredicted'), 0) AS unpredicted_energy,
    count(*) FILTER (cause = 'outage') AS idle_inverters
FROM inverters
GROUP BY station_code
HAVING sum(loss) > 0
