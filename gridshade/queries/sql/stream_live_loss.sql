-- uses: current_live_readings
WITH inverter_today AS (FROM current_live_readings)
SELECT * FROM (${curtailment_loss})
