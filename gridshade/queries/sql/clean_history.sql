-- uses: run_history
SELECT * EXCLUDE (run) FROM run_history WHERE run = 'today'
