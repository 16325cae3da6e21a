-- uses: points_of_one_sensor
WITH irradiance_points AS (FROM points_of_one_sensor)
SELECT * FROM (${curtailment_loss})
