-- uses: run_best_fit
SELECT * EXCLUDE (run) FROM run_best_fit WHERE run = 'today'
