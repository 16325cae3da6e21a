-- uses: run_registry
SELECT * EXCLUDE (run) FROM run_registry WHERE run = 'today'
