"""Detect sensor faults that corrupt the daily maximum, which the estimate uses as irradiation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridshade.analytics.inverter_yield import MAX_DAILY_IRRADIATION
from gridshade.clock import DEFAULT_UTC_OFFSET_HOURS
from gridshade.functions.times import SECONDS_PER_HOUR, seconds_since_midnight
from gridshade.operators import weather
from gridshade.operators.rows import repartition_by_keys
from gridshade.scratch import materialize

# Upper bound on solar irradiance in W/m^2, even above the atmosphere.
MAX_IRRADIANCE = 1400
# Local hours: it is always dark before EARLIEST_DAWN and always light within the DAYLIGHT range.
EARLIEST_DAWN, DAYLIGHT = 5, (9, 15)
# A cumulative reading that is unchanged for this many daylight hours indicates a sensor failure.
FLATLINE_HOURS = 2


def detect_sensor_faults(
    points: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Return faulty sensor-days with their maximum and last readings.

    Readings are deduplicated per timestamp, keeping the maximum. `fault` is the first matching rule:

    - "dead": readings never exceed 0 despite spanning `FLATLINE_HOURS` of daylight;
    - "late_reset": the day starts before dawn with yesterday's total, and today's stays below it;
    - "spike": the maximum exceeds the daily irradiation limit, or was reached at a rate above
      `MAX_IRRADIANCE` and either more than doubled the total or later dropped;
    - "stuck": readings stay at the maximum for at least `FLATLINE_HOURS` of daylight.

    Faults that don't affect the maximum, such as an invalid negative reading, are not reported.
    """
    sensor_day_keys = [*weather.SENSOR_KEYS, "local_date"]
    value, second = F.col("value"), F.col("second")
    # Lead with the hash: Spark sorts fastest when the first column distinguishes sensor-days.
    day_window = Window.partitionBy("day_hash", *sensor_day_keys)
    ordered_window = day_window.orderBy(second)
    valid_reading = F.when(value >= 0, F.struct(second, value))
    parsed_points = weather.usable_points(points, utc_offset_hours).select(
        *sensor_day_keys,
        seconds_since_midnight("point_utc", utc_offset_hours).alias("second"),
        F.col("qx012_max").alias("value"),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*sensor_day_keys, second).agg(F.max(value).alias("value"))

    readings = (
        deduplicate(
            repartition_by_keys(
                materialize(parsed_points, "points"), sensor_day_keys, deduplicate
            )
        )
        .withColumn("day_hash", F.xxhash64(*sensor_day_keys))
        .withColumns(
            {
                "before": F.last(valid_reading, True).over(
                    ordered_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "is_peak": value == F.max(value).over(day_window),
            }
        )
    )

    is_peak = F.col("is_peak")
    delta = value - F.col("before.value")
    exceeds_max_rate = delta * SECONDS_PER_HOUR > MAX_IRRADIANCE * (
        second - F.col("before.second")
    )
    daylight_second = F.when(
        second.between(*(hour * SECONDS_PER_HOUR for hour in DAYLIGHT)), second
    )
    is_before_dawn = second < EARLIEST_DAWN * SECONDS_PER_HOUR
    peak_second = F.when(is_peak, daylight_second)
    daily_stats = readings.groupBy(sensor_day_keys).agg(
        F.max(value).alias("max_qx012"),
        F.max_by(value, second).alias("closing_qx012"),
        (F.max(valid_reading)["value"] < F.max(value)).alias("fell"),
        F.min_by(is_peak & is_before_dawn, second).alias("opened_high"),
        F.bool_or(is_peak & exceeds_max_rate).alias("leapt"),
        F.bool_or(is_peak & exceeds_max_rate & (delta > F.col("before.value"))).alias(
            "doubled"
        ),
        (F.max(daylight_second) - F.min(daylight_second)).alias("daylight_seconds"),
        (F.max(peak_second) - F.min(peak_second)).alias("peak_seconds"),
    )

    daily_max = F.col("max_qx012")
    flatline_seconds = FLATLINE_HOURS * SECONDS_PER_HOUR
    exceeds_daily_limit = daily_max > MAX_DAILY_IRRADIATION * weather.WH_PER_KWH
    fault = (
        F.when(
            daily_max <= 0,
            F.when(F.col("daylight_seconds") >= flatline_seconds, "dead"),
        )
        .when(F.col("opened_high") & F.col("fell"), "late_reset")
        .when(
            exceeds_daily_limit | F.col("doubled") | (F.col("leapt") & F.col("fell")),
            "spike",
        )
        .when(F.col("peak_seconds") >= flatline_seconds, "stuck")
    )
    faulty_days = daily_stats.where(fault.isNotNull())
    return faulty_days.select(
        *sensor_day_keys, fault.alias("fault"), daily_max, "closing_qx012"
    )
