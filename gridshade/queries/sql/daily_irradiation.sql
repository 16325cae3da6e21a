-- uses: run_irradiation
SELECT * EXCLUDE (run) FROM run_irradiation WHERE run = 'today'
