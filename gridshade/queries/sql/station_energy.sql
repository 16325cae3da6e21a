-- uses: run_energy
SELECT * EXCLUDE (run) FROM run_energy WHERE run = 'today'
