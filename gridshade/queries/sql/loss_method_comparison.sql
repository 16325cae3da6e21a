-- uses: curtailment_tiers, run_capacity_totals, benchmark_loss
SELECT
    station_code, tier, benchmark_rows, limit_power AS by_benchmark,
    scaled_energy - totals.actual_energy AS by_capacity,
    pooled_energy - totals.actual_energy AS by_pooled_capacity
FROM curtailment_tiers
JOIN run_capacity_totals AS totals USING (station_code)
LEFT JOIN benchmark_loss USING (station_code)
WHERE run = 'today'
