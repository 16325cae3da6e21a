-- uses: run_losses
SELECT
    station_code, loss_method, report_date,
    max(limit_power) FILTER (run = 'as_first_known') AS first_loss,
    max(limit_power) FILTER (run = 'restated') AS restated_loss
FROM run_losses
WHERE run IN ('as_first_known', 'restated')
GROUP BY ALL
