-- uses: run_best_fit, run_nearest, run_similar_or_latest
SELECT run, station_code, report_date, 30 AS baseline_type FROM run_best_fit
UNION ALL
SELECT run, station_code, report_date, 7 FROM run_nearest
UNION ALL
SELECT run, station_code, report_date, 0 FROM run_similar_or_latest
