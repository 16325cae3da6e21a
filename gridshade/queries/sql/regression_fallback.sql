-- uses: curtailment_tiers, best_fit_day, yield_model
SELECT
    station_code, curtailed_days, coalesce(points, 0) AS candidates, r_square,
    CASE WHEN points IS NULL THEN 'no_candidates'
        WHEN r_square > 0.9 THEN 'no_close_day' ELSE 'poor_fit' END AS reason
FROM curtailment_tiers
ANTI JOIN best_fit_day USING (station_code)
LEFT JOIN yield_model USING (station_code)
WHERE tier = 'heavy'
