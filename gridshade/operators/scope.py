"""Filter the source tables to the rows in scope for a run."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade import schemas
from gridshade.clock import RunClock
from gridshade.functions.values import is_finite, sanitize_columns
from gridshade.operators.rows import join_by_station
from gridshade.settings import DEFAULT_SETTINGS, Settings


def is_approved() -> Column:
    """Return whether a log row is approved."""
    return F.col("check_status") == schemas.CHECK_STATUS_APPROVED


def is_curtailed() -> Column:
    """Return whether a log row reports curtailment, i.e. a finite, non-zero loss. Never null."""
    loss = F.col("limit_power")
    return loss.isNotNull() & (loss != 0) & is_finite(loss)


def is_inverter(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether a registry row describes an inverter."""
    return F.col("device_type_code").isin(*settings.inverter_types)


def log_window(station_day: DataFrame, clock: RunClock) -> DataFrame:
    """Return log rows with a station code, from the start of the lookback window through today."""
    in_window = F.col("report_date").between(clock.window_start, clock.today)
    return station_day.where(in_window & F.col("station_code").isNotNull())


def curtailed_stations(station_day: DataFrame, clock: RunClock) -> DataFrame:
    """Return the stations with a curtailment report in the window, whether approved or not."""
    return (
        log_window(station_day, clock)
        .where(is_curtailed())
        .select("station_code")
        .distinct()
    )


def filter_to_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep rows whose station is in `stations`."""
    return join_by_station(df, stations, ["station_code"], "left_semi")


def approved_log(station_day: DataFrame, clock: RunClock) -> DataFrame:
    """Return the approved log rows in the window, including duplicates and amendments."""
    return (
        log_window(station_day, clock)
        .where(is_approved())
        .select(sanitize_columns(schemas.STATION_LOG))
    )


def registered_inverters(
    device: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the registry's inverter rows, including duplicates."""
    return device.where(is_inverter(settings)).select(sanitize_columns(schemas.DEVICE))


def live_readings(inverter_today: DataFrame, clock: RunClock) -> DataFrame:
    """Return all stations' uncleaned live readings for the estimated days."""
    return (
        inverter_today.where(F.col("data_date").between(clock.first_day, clock.today))
        .withColumnRenamed("data_date", "report_date")
        .select(sanitize_columns(schemas.READINGS))
    )


def history_of_days(inverter_day: DataFrame, days: list[date]) -> DataFrame:
    """Return all stations' uncleaned history rows for the given days."""
    return inverter_day.where(F.col("report_date").isin(days)).select(
        schemas.HISTORY.names
    )
