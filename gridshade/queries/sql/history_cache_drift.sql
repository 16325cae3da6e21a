-- uses: checked_lines, history_cache_plan
WITH kept AS (
    SELECT cache_date FROM history_cache_plan WHERE cache_action = 'keep'
), cached AS (
    SELECT cache_date, station_code, device_code, inverter_actual_power
    FROM checked_lines JOIN kept USING (cache_date)
    WHERE good
), source AS (
    SELECT
        cache_date, station_code, nullif(device_code, ''),
        CASE WHEN isfinite(inverter_actual_power) THEN inverter_actual_power END
    FROM inverter_day JOIN kept ON report_date = cache_date
)
SELECT
    cache_date, station_code,
    count(*) FILTER (missing) AS missing_rows, count(*) FILTER (NOT missing) AS extra_rows
FROM (
    SELECT cache_date, station_code, true AS missing FROM (FROM source EXCEPT ALL FROM cached)
    UNION ALL
    SELECT cache_date, station_code, false FROM (FROM cached EXCEPT ALL FROM source)
)
WHERE station_code IS NOT NULL
GROUP BY ALL
