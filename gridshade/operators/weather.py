"""Aggregate raw time-series points into irradiation per station, sensor and local date."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.clock import DEFAULT_UTC_OFFSET_HOURS, RunClock
from gridshade.functions import times
from gridshade.functions.values import all_not_null, finite_or_null, is_finite, parse_as
from gridshade.operators.rows import with_computed_once

# Naming conventions of the time-series store: the system database, the weather series suffix, and
# the prefix and suffix around the station code in a weather series name.
SYSTEM_DATABASE = "_internal"
WEATHER_SUFFIX = "203PT10M"
STATION_PREFIX = "S"
STATION_SUFFIX = "M203PT10M"

# Sensors report Wh/m², while the operating log uses kWh/m².
WH_PER_KWH = 1000

SENSOR_KEYS = ["db_name", "station_code", "sensor_code"]


def parse_station_code() -> Column:
    """Parse the station code from the series name, returning null if it is not numeric."""
    unprefixed = F.replace("measurement", F.lit(STATION_PREFIX))
    return parse_as(
        F.replace(unprefixed, F.lit(STATION_SUFFIX)), "[0-9]{1,18}", "bigint"
    )


def is_weather_series() -> Column:
    """Return a predicate matching weather series outside the system database."""
    return (F.col("db_name") != SYSTEM_DATABASE) & F.col("measurement").endswith(
        WEATHER_SUFFIX
    )


def usable_points(
    points: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Return valid weather points with `station_code`, `point_utc` and `local_date` added.

    Supports both batch and streaming DataFrames.
    """
    parsed = with_computed_once(
        points.where(
            is_weather_series() & is_finite("qx012_max") & all_not_null("sensor_code")
        ),
        station_code=parse_station_code(),
        point_utc=times.parse_utc("point_time"),
    )
    return parsed.where(all_not_null("station_code", "point_utc")).withColumn(
        "local_date", times.local_date("point_utc", utc_offset_hours)
    )


def rejected_points(points: DataFrame) -> DataFrame:
    """Return invalid weather points, with the first failed validation check as `reason`."""
    reason = (
        F.when(parse_station_code().isNull(), "bad_name")
        .when(times.parse_utc("point_time").isNull(), "bad_time")
        .when(F.col("sensor_code").isNull(), "no_sensor")
        .when(finite_or_null("qx012_max").isNull(), "no_value")
    )
    return (
        points.where(is_weather_series())
        .withColumn("reason", reason)
        .where(all_not_null("reason"))
    )


def daily_irradiation(points: DataFrame, clock: RunClock) -> DataFrame:
    """Compute irradiation in Wh/m² per sensor and estimated day, up to the clock's time of day.

    Sensors report a running total since local midnight, so the maximum is the daily total.
    A sensor replicated in two databases produces two rows.
    """
    elapsed_seconds = (clock.now - clock.midnight(clock.today)).total_seconds()
    recent_points = points.where(
        _written_between(clock.midnight(clock.first_day), clock.now)
    )
    valid_points = usable_points(recent_points, clock.utc_offset_hours)
    if clock.days > 1:
        time_of_day = times.seconds_since_midnight("point_utc", clock.utc_offset_hours)
        valid_points = valid_points.where(time_of_day <= elapsed_seconds)
    return valid_points.groupBy(*SENSOR_KEYS, "local_date").agg(
        F.max("qx012_max").alias("max_qx012")
    )


def series_catalog(points: DataFrame, clock: RunClock) -> DataFrame:
    """List every exported series with its usage status and its activity in the last 24 hours."""
    since = clock.now - timedelta(days=1) + timedelta(seconds=1)
    is_recent = (
        _written_between(since, clock.now) & times.parse_utc("point_time").isNotNull()
    )
    recent = F.col("recent")
    series = (
        points.withColumn("recent", is_recent)
        .groupBy("db_name", "measurement")
        .agg(
            F.count_if(recent).alias("recent_points"),
            F.count_if(recent & is_finite("qx012_max")).alias("recent_values"),
            F.count_distinct(F.when(recent, F.col("sensor_code"))).alias("sensors"),
        )
        .withColumn("station_code", parse_station_code())
    )
    status = (
        F.when(F.col("db_name") == SYSTEM_DATABASE, "system")
        .when(~is_weather_series(), "other")
        .when(F.col("station_code").isNull(), "bad_name")
        .when(F.col("recent_points") == 0, "empty")
        .when(F.col("recent_values") == 0, "no_field")
        .otherwise("used")
    )
    return series.select(
        "db_name",
        "measurement",
        "station_code",
        status.alias("status"),
        "recent_points",
        "sensors",
    )


def _written_between(start: datetime, end: datetime) -> Column:
    # Compare raw strings instead of parsed timestamps so predicate pushdown can skip row groups.
    return F.col("point_time").between(times.format_utc(start), times.format_utc(end))
