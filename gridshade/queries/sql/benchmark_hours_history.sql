-- uses: run_benchmark_history
SELECT * EXCLUDE (run) FROM run_benchmark_history WHERE run = 'today'
