-- uses: usable_points
WITH timed AS (
    SELECT
        db_name, station_code, sensor_code, local_date,
        epoch(point_utc + INTERVAL 8 HOUR) - epoch(local_date) AS clock, max(qx012_max) AS total
    FROM usable_points
    GROUP BY ALL
), steps AS (
    SELECT
        *, total = max(total) OVER whole AS is_peak, clock BETWEEN 9 * 3600 AND 15 * 3600 AS is_light,
        arg_max(total, clock) FILTER (total >= 0) OVER earlier AS total_before,
        (total - total_before) * 3600 > 1400 * (clock - max(clock) FILTER (total >= 0) OVER earlier)
            AS too_fast
    FROM timed
    WINDOW
        whole AS (PARTITION BY db_name, station_code, sensor_code, local_date),
        earlier AS (whole ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (fell)
FROM (
    SELECT
        db_name, station_code, sensor_code, local_date,
        arg_max(total, clock) FILTER (total >= 0) < max(total) AS fell,
        CASE
            WHEN max(total) <= 0 THEN CASE
                WHEN max(clock) FILTER (is_light) - min(clock) FILTER (is_light) >= 7200 THEN 'dead'
            END
            WHEN arg_min(is_peak, clock) AND min(clock) < 5 * 3600 AND fell THEN 'late_reset'
            WHEN max(total) > 12000
                OR bool_or(is_peak AND too_fast AND total > 2 * total_before)
                OR (bool_or(is_peak AND too_fast) AND fell) THEN 'spike'
            WHEN max(clock) FILTER (is_light AND is_peak) - min(clock) FILTER (is_light AND is_peak)
                >= 7200 THEN 'stuck'
        END AS fault,
        max(total) AS max_qx012, arg_max(total, clock) AS closing_qx012
    FROM steps
    GROUP BY db_name, station_code, sensor_code, local_date
)
WHERE fault IS NOT NULL
