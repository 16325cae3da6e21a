SELECT *
FROM (
    SELECT
        *,
        CAST(try_strptime(
            regexp_extract(file_path, '(?:^|/)inverter_d_(\d{8})\.csv$', 1), '%Y%m%d'
        ) AS DATE) AS cache_date,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
            THEN [
                CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
            ]
        END AS fields
    FROM history_cache_lines
)
WHERE cache_date IS NOT NULL
