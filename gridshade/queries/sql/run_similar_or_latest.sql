-- uses: run_candidates, run_tiers
SELECT
    run, station_code,
    CASE WHEN min(qx_deviation) <= 0.05
        THEN first(report_date ORDER BY qx_deviation NULLS LAST, report_date)
        ELSE max(report_date) END AS report_date,
    CASE WHEN min(qx_deviation) <= 0.05 THEN 'similar' ELSE 'latest' END AS pick_rule
FROM run_candidates JOIN run_tiers USING (run, station_code)
WHERE tier = 'light'
GROUP BY run, station_code
