-- uses: history_corrections_merge
SELECT
    station_code, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
    count(*) AS counted_days, count(*) FILTER (loss > 0) AS curtailed_days,
    sum(produced) AS energy, sum(loss) AS reported_loss,
    sum(loss) / (sum(loss) + sum(produced)) AS curtailment_rate
FROM (
    SELECT station_code, report_date, sum(inverter_actual_power) AS produced
    FROM history_corrections_merge
    WHERE inverter_actual_power > 0
    GROUP BY ALL
) AS measured
JOIN (
    SELECT
        station_code, report_date,
        max(CASE WHEN isfinite(limit_power) THEN abs(limit_power) ELSE 0 END) AS loss
    FROM station_day
    WHERE check_status = 1
    GROUP BY ALL
) AS logged USING (station_code, report_date)
GROUP BY ALL
