-- uses: run_inverter_balances, curtailment_loss
SELECT
    station_code,
    CAST(row_number() OVER (
        PARTITION BY station_code
        ORDER BY round(expected_energy - actual_energy, 6) DESC, device_full_code
    ) AS INTEGER) AS loss_rank,
    device_full_code, expected_energy, actual_energy,
    expected_energy - actual_energy AS inverter_loss
FROM run_inverter_balances JOIN curtailment_loss USING (station_code)
WHERE run = 'today' AND loss_method = 'benchmark' AND round(expected_energy - actual_energy, 6) > 0
QUALIFY loss_rank <= 5
