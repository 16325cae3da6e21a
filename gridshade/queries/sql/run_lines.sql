-- uses: run_candidates, run_tiers
WITH lines AS (
    SELECT
        run, station_code, count(*) AS points, avg(energy) AS mean_energy,
        min(energy) = max(energy) AS level,
        level OR min(resource_value) = max(resource_value) AS flat,
        CASE WHEN flat THEN 0 ELSE regr_slope(energy, resource_value) END AS slope,
        CASE WHEN flat THEN mean_energy ELSE regr_intercept(energy, resource_value) END AS intercept
    FROM run_candidates JOIN run_tiers USING (run, station_code)
    WHERE tier = 'heavy'
    GROUP BY run, station_code
)
SELECT
    run, station_code, points, slope, intercept,
    CASE WHEN points = 1 THEN NULL WHEN level THEN 1 WHEN flat THEN 0
        ELSE 1 - sum(pow(energy - intercept - slope * resource_value, 2))
            / sum(pow(energy - mean_energy, 2))
    END AS r_square
FROM lines JOIN run_candidates USING (run, station_code)
GROUP BY run, station_code, points, slope, intercept, level, flat
