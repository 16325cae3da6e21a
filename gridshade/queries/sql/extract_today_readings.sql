-- uses: run_readings
SELECT * EXCLUDE (run) FROM run_readings WHERE run = 'today'
