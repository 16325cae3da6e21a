-- uses: run_tiers
SELECT * EXCLUDE (run) FROM run_tiers WHERE run = 'today'
