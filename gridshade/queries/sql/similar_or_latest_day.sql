-- uses: run_similar_or_latest
SELECT * EXCLUDE (run) FROM run_similar_or_latest WHERE run = 'today'
