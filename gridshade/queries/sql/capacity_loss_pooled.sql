-- uses: run_capacity_totals, curtailment_tiers
SELECT
    station_code, report_date, pooled_energy AS expected_energy, actual_energy,
    pooled_energy - actual_energy AS limit_power
FROM run_capacity_totals JOIN curtailment_tiers USING (station_code)
WHERE run = 'today' AND capacity_method
