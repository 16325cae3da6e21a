-- uses: run_baseline
SELECT * EXCLUDE (run) FROM run_baseline WHERE run = 'today'
