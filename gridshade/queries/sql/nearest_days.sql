-- uses: run_nearest
SELECT * EXCLUDE (run) FROM run_nearest WHERE run = 'today'
