-- uses: history_cache_plan, synced_cache
SELECT
    cache_date, CASE cache_action WHEN 'keep' THEN 'kept' ELSE 'fetched' END AS origin,
    count(synced_cache.cache_date) AS row_count, count(DISTINCT station_code) AS station_count,
    coalesce(sum(inverter_actual_power) FILTER (isfinite(inverter_actual_power)), 0) AS energy
FROM history_cache_plan LEFT JOIN synced_cache USING (cache_date)
WHERE cache_action <> 'expire'
GROUP BY ALL
