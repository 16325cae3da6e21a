-- uses: run_losses
SELECT * EXCLUDE (run) FROM run_losses WHERE run IN ('restated', 'yesterday', 'today')
