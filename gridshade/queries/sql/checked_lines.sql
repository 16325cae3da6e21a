-- uses: daily_file_lines
WITH texts AS (
    SELECT
        file_path, cache_date, coalesce(len(fields) = len(header), false) AS fits_header,
        nullif(fields[list_position(header, 'station_code')], '') AS station,
        nullif(fields[list_position(header, 'device_code')], '') AS device_code,
        nullif(fields[list_position(header, 'report_date')], '') AS dated,
        nullif(fields[list_position(header, 'device_capacity')], '') AS capacity,
        nullif(fields[list_position(header, 'inverter_actual_power')], '') AS energy,
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number
    FROM daily_file_lines
    LEFT JOIN (
        SELECT file_path, fields AS header FROM daily_file_lines
        WHERE line_no = 0 AND line_text <> ''
    ) AS headers USING (file_path)
    WHERE line_no <> 0 AND line_text <> ''
)
SELECT
    file_path, cache_date,
    TRY_CAST(regexp_extract(station, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS station_code,
    device_code,
    TRY_CAST(regexp_extract(dated, '^\d{4}-\d\d-\d\d$') AS DATE) AS report_date,
    TRY_CAST(capacity AS DOUBLE) AS device_capacity,
    TRY_CAST(energy AS DOUBLE) AS inverter_actual_power,
    fits_header
        AND (station IS NULL OR station_code IS NOT NULL)
        AND (dated IS NULL OR report_date IS NOT NULL)
        AND (capacity IS NULL
            OR regexp_full_match(capacity, number) AND isfinite(device_capacity))
        AND (energy IS NULL
            OR regexp_full_match(energy, number) AND isfinite(inverter_actual_power))
        AS good
FROM texts
