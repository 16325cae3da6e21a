-- uses: usable_points
WITH times AS (
    SELECT DISTINCT db_name, station_code, sensor_code, point_utc
    FROM usable_points
    WHERE timezone('UTC', loaded_at) BETWEEN point_utc AND point_utc + INTERVAL 48 HOUR
), marked AS (
    SELECT *, point_utc > lag(point_utc) OVER sensor + INTERVAL 10 MINUTE AS after_gap
    FROM times
    WINDOW sensor AS (PARTITION BY db_name, station_code, sensor_code ORDER BY point_utc)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER sensor AS gaps
    FROM marked
    WINDOW sensor AS (PARTITION BY db_name, station_code, sensor_code ORDER BY point_utc)
)
SELECT
    db_name, station_code, sensor_code, min(point_utc) AS session_start,
    max(point_utc) AS session_end, count(*) AS point_times
FROM numbered
GROUP BY db_name, station_code, sensor_code, gaps
