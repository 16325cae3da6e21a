-- uses: run_expected
SELECT * EXCLUDE (run) FROM run_expected WHERE run = 'today'
