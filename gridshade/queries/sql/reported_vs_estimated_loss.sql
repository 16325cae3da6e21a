-- uses: loss_replay
WITH estimated AS (
    SELECT station_code, report_date, arg_min(limit_power, loss_method) AS estimated_loss
    FROM loss_replay
    GROUP BY ALL
), reported AS (
    SELECT
        station_code, report_date,
        CASE WHEN isfinite(limit_power) THEN abs(limit_power) ELSE 0 END AS reported_loss
    FROM station_day
    WHERE check_status = 1 AND station_code IS NOT NULL
        AND report_date BETWEEN DATE '2024-01-28' AND DATE '2024-01-30'
    QUALIFY row_number() OVER (
        PARTITION BY station_code, report_date ORDER BY loaded_at DESC, reported_loss DESC
    ) = 1
)
SELECT
    station_code, report_date, reported_loss, estimated_loss,
    CASE WHEN estimated_loss > 0 AND reported_loss > 0 THEN 'both'
        WHEN estimated_loss > 0 THEN 'estimated_only' ELSE 'reported_only' END AS agreement,
    estimated_loss / nullif(reported_loss, 0) AS loss_ratio
FROM estimated FULL JOIN reported USING (station_code, report_date)
WHERE estimated_loss > 0 OR reported_loss > 0
