-- uses: run_ordinary_history
SELECT * EXCLUDE (run) FROM run_ordinary_history WHERE run = 'today'
