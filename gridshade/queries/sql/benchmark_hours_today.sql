-- uses: run_benchmark_today
SELECT * EXCLUDE (run) FROM run_benchmark_today WHERE run = 'today'
