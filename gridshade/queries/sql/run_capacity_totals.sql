-- uses: run_readings, run_registry
WITH counted AS (
    SELECT
        run, station_code, report_date, template_machine = 1 AS is_benchmark,
        coalesce(daily_gen, 0) AS energy, coalesce(run_readings.device_capacity, 0) AS capacity,
        sum(capacity) OVER (PARTITION BY run, station_code) AS station_capacity
    FROM run_readings LEFT JOIN run_registry USING (run, station_code, device_full_code)
)
SELECT
    run, station_code, report_date, sum(energy) AS actual_energy,
    count(*) FILTER (is_benchmark) AS benchmark_rows,
    coalesce(sum(station_capacity / nullif(capacity, 0) * energy) FILTER (is_benchmark), 0)
        AS scaled_energy,
    coalesce(
        max(station_capacity) * sum(energy) FILTER (is_benchmark)
            / nullif(sum(capacity) FILTER (is_benchmark), 0),
        0
    ) AS pooled_energy
FROM counted
GROUP BY run, station_code, report_date
