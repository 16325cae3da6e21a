"""Candidate baseline days: uncurtailed days and their irradiation deviation from today."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.clock import RunClock
from gridshade.functions.values import relative_deviation, zero_if_null
from gridshade.operators.neighbours import join_neighbours
from gridshade.operators.rows import join_by_station
from gridshade.operators.scope import is_approved, is_curtailed
from gridshade.operators.tiers import log_by_estimated_day
from gridshade.operators.weather import WH_PER_KWH
from gridshade.schemas import STATION_AS_OF_KEYS, STATION_DATE_KEYS
from gridshade.settings import DEFAULT_SETTINGS, Settings


def uncurtailed_days(log: DataFrame, clock: RunClock) -> DataFrame:
    """Return approved log rows that report no curtailment, with null irradiation set to 0."""
    return log_by_estimated_day(
        log.where(is_approved() & ~is_curtailed()), clock
    ).select(
        *STATION_AS_OF_KEYS,
        "report_date",
        zero_if_null("resource_value").alias("resource_value"),
    )


def with_energy(days: DataFrame, station_energy: DataFrame) -> DataFrame:
    """Add each day's station `energy`, or 0 if missing. History ends before the estimated day."""
    historical_energy = F.when(F.col("report_date") < F.col("as_of"), F.col("energy"))
    return days.join(station_energy, STATION_DATE_KEYS, "left").select(
        *days.columns, zero_if_null(historical_energy).alias("energy")
    )


def sensor_figures(
    irradiation: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the estimated day's irradiation in kWh/m^2, per sensor or as each station's maximum."""
    sensors = irradiation.select(
        F.col("local_date").alias("as_of"),
        "station_code",
        (F.col("max_qx012") / WH_PER_KWH).alias("today_irradiation"),
    )
    if settings.single_sensor:
        return sensors.groupBy(STATION_AS_OF_KEYS).agg(
            F.max("today_irradiation").alias("today_irradiation")
        )
    return sensors


def candidate_days(
    days: DataFrame, station_energy: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Join uncurtailed days to their energy and to each of their station's sensors."""
    return join_sensors(with_energy(days, station_energy), sensors)


def join_sensors(days: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join each day to every sensor of its station and compute `qx_deviation` per pair.

    If a station has no sensor, today's irradiation is 0 and the deviation is null.
    """
    return _with_deviation(days.join(sensors, STATION_AS_OF_KEYS, "left"), days)


def stations_with_excess_sensors(
    sensors: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the stations with more sensors than `join_nearest_sensors` would select per day."""
    sensor_counts = sensors.groupBy(STATION_AS_OF_KEYS).agg(
        F.count("*").alias("sensors")
    )
    return sensor_counts.where(F.col("sensors") > 2 * settings.nearest_days).select(
        STATION_AS_OF_KEYS
    )


def join_nearest_sensors(
    days: DataFrame,
    sensors: DataFrame,
    skewed_stations: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Like `join_sensors`, but for `skewed_stations` prune the pairs no baseline can select.

    A day fills at most `nearest_days` baseline slots, using its closest sensors. Its deviation from
    a sensor is `|day / sensor - 1|`, so when sorted by `1 / sensor` these are adjacent to `1 / day`.
    """

    def filter_by_skew(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return join_by_station(df, skewed_stations, STATION_AS_OF_KEYS, how)

    def reciprocal(col_name: str, default: float) -> Column:
        return F.coalesce(F.try_divide(F.lit(1.0), col_name), F.lit(default))

    # A zero-irradiation sensor is the farthest from any day, and a zero-irradiation day is
    # equidistant from all other sensors.
    sort_values = reciprocal("resource_value", -math.inf), reciprocal(
        "today_irradiation", math.inf
    )
    reach = settings.nearest_days
    nearest_pairs = join_neighbours(
        filter_by_skew(days),
        filter_by_skew(sensors),
        STATION_AS_OF_KEYS,
        sort_values,
        reach,
    )
    unskewed_pairs = join_sensors(
        filter_by_skew(days, "left_anti"), filter_by_skew(sensors, "left_anti")
    )
    return unskewed_pairs.unionByName(_with_deviation(nearest_pairs, days))


def _with_deviation(pairs: DataFrame, days: DataFrame) -> DataFrame:
    today_irradiation = zero_if_null("today_irradiation")
    return pairs.select(
        *days.columns,
        today_irradiation.alias("today_irradiation"),
        relative_deviation("resource_value", today_irradiation).alias("qx_deviation"),
    )
