-- uses: yield_model_residuals
SELECT
    min_r2_percent, max_power_percent, max_qx_percent,
    count(station_code) AS passing_rows, count(DISTINCT station_code) AS passing_stations
FROM (
    SELECT *, unnest([2, 5, 10]) AS max_qx_percent
    FROM (
        SELECT *, unnest([2, 5, 10]) AS max_power_percent
        FROM (SELECT unnest([80, 90, 95]) AS min_r2_percent)
    )
) AS gates
LEFT JOIN yield_model_residuals
    ON r_square > min_r2_percent / 100
    AND power_deviation <= max_power_percent / 100
    AND qx_deviation <= max_qx_percent / 100
GROUP BY ALL
