-- uses: run_residuals
SELECT * EXCLUDE (run) FROM run_residuals WHERE run = 'today'
