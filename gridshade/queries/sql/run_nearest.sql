-- uses: run_candidates, run_tiers, run_best_fit
SELECT
    run, station_code,
    CAST(row_number() OVER (
        PARTITION BY run, station_code
        ORDER BY
            qx_deviation NULLS LAST, qx_deviation IS NULL AND resource_value = 0, report_date DESC
    ) AS INTEGER) AS pick_no,
    report_date, qx_deviation
FROM run_candidates
JOIN run_tiers USING (run, station_code)
ANTI JOIN run_best_fit USING (run, station_code)
WHERE tier <> 'light'
QUALIFY pick_no <= 7
