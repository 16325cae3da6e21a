-- uses: run_log
SELECT * EXCLUDE (run) FROM run_log WHERE run = 'today'
