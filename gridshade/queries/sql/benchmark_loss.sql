-- uses: run_benchmark_loss
SELECT * EXCLUDE (run) FROM run_benchmark_loss WHERE run = 'today'
