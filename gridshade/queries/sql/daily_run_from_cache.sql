-- uses: cached_history
WITH inverter_day AS (FROM cached_history)
SELECT * FROM (${daily_curtailment_run})
