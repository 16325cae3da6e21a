-- uses: curtailment_loss, curtailment_tiers
SELECT
    coalesce(station_tier, 'all') AS tier, coalesce(method, 'all') AS loss_method,
    count(DISTINCT station_code) AS stations, coalesce(sum(limit_power), 0) AS total_loss,
    coalesce(max(limit_power), 0) AS largest_loss
FROM (
    SELECT station_code, coalesce(tier, 'none') AS station_tier, loss_method AS method, limit_power
    FROM curtailment_loss LEFT JOIN curtailment_tiers USING (station_code)
)
GROUP BY CUBE (station_tier, method)
