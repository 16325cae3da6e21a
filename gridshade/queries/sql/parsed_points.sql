SELECT
    * EXCLUDE (digits),
    CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN CAST(digits AS BIGINT) END
        AS station_code,
    CASE WHEN regexp_full_match(point_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(point_time, '%Y-%m-%dT%H:%M:%SZ') END AS point_utc
FROM (
    SELECT *, replace(replace(measurement, 'S', ''), 'M203PT10M', '') AS digits
    FROM irradiance_points
)
