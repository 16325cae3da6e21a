-- uses: daily_file_lines, history_days
SELECT
    cache_date,
    CASE WHEN cache_date < DATE '2023-12-01' THEN 'expire'
        WHEN files > 0 THEN 'keep' ELSE 'fetch' END AS cache_action,
    coalesce(files, 0) AS file_count
FROM history_days
FULL JOIN (
    SELECT cache_date, count(DISTINCT file_path) AS files FROM daily_file_lines GROUP BY ALL
) AS held USING (cache_date)
