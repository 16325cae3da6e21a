-- uses: current_log, current_registry, history_corrections_merge, current_live_readings
WITH
    station_day AS (FROM current_log),
    device AS (FROM current_registry),
    inverter_day AS (FROM history_corrections_merge),
    inverter_today AS (FROM current_live_readings),
    merged_points AS (${points_of_one_sensor})
SELECT * FROM (WITH irradiance_points AS (FROM merged_points) SELECT * FROM (${pooled_losses}))
