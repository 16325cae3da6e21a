-- uses: run_stations
SELECT * EXCLUDE (run) FROM run_stations WHERE run = 'today'
