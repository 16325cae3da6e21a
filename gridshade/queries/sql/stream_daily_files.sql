-- uses: checked_lines
SELECT
    file_path, count(*) FILTER (good) AS good_rows, count(*) FILTER (good IS NOT true) AS bad_rows,
    coalesce(sum(inverter_actual_power) FILTER (good AND inverter_actual_power > 0), 0) AS energy
FROM checked_lines
GROUP BY ALL
