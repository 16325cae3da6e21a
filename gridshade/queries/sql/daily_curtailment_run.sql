-- uses: run_losses, runs
SELECT station_code, report_date, limit_power, now AS updatetime
FROM run_losses JOIN runs USING (run)
WHERE run = 'today'
