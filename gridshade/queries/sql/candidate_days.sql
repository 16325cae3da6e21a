-- uses: run_candidates
SELECT * EXCLUDE (run) FROM run_candidates WHERE run = 'today'
