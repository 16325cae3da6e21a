-- uses: curtailed_stations, baseline_days, curtailment_loss, capacity_loss, expected_generation
SELECT
    station_code, coalesce(tier, 'none') AS tier, coalesce(places, 0) AS baseline_rows,
    CASE
        WHEN station_code IN (SELECT station_code FROM curtailment_loss) THEN 'published'
        WHEN curtailed_days IS NULL THEN 'not_approved'
        WHEN station_code NOT IN (
            SELECT station_code FROM run_readings WHERE run = 'today' AND station_code IS NOT NULL
        ) THEN 'no_readings'
        WHEN station_code NOT IN (
            SELECT station_code FROM run_benchmark_today
            WHERE run = 'today' AND benchmark_hours IS NOT NULL
        ) THEN 'no_benchmark'
        WHEN station_code IN (
            SELECT station_code FROM capacity_loss
            UNION SELECT station_code FROM expected_generation WHERE expected_energy IS NOT NULL
        ) THEN 'no_loss'
        WHEN places IS NULL THEN 'no_baseline'
        ELSE 'no_prediction'
    END AS outcome
FROM curtailed_stations
LEFT JOIN curtailment_tiers USING (station_code)
LEFT JOIN (SELECT station_code, count(*) AS places FROM baseline_days GROUP BY ALL) AS chosen
    USING (station_code)
