-- uses: run_lines
SELECT * EXCLUDE (run) FROM run_lines WHERE run = 'today'
