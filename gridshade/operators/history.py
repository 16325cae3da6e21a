"""Clean and aggregate the inverter history used by the estimate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.clock import RunClock
from gridshade.functions.values import finite_or_null, is_positive
from gridshade.schemas import HISTORY, STATION_DATE_KEYS


def filter_to_window(df: DataFrame, clock: RunClock) -> DataFrame:
    """Keep rows dated from the start of the lookback window through yesterday."""
    return df.where(F.col("report_date").between(clock.window_start, clock.yesterday))


def filter_producing_readings(inverter_day: DataFrame) -> DataFrame:
    """Keep readings with a non-null station code and positive energy.

    Keys are only renamed, so the planner retains the input's partitioning.
    """
    is_producing = F.col("station_code").isNotNull() & is_positive(
        "inverter_actual_power"
    )
    return (
        inverter_day.where(is_producing)
        .withColumn("device_capacity", finite_or_null("device_capacity"))
        .withColumnRenamed("device_code", "device_full_code")
    )


def clean_history(inverter_day: DataFrame, clock: RunClock) -> DataFrame:
    """Return the window's producing readings, with empty device codes set to null."""
    readings = filter_producing_readings(
        filter_to_window(inverter_day.select(HISTORY.names), clock)
    )
    return readings.withColumn(
        "device_full_code", F.nullif("device_full_code", F.lit(""))
    )


def station_energy(history: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum energy per station and day over all clean readings, including unregistered inverters.

    Extra grouping columns in `per` produce partial sums, which `merge_energy_sums` combines.
    """
    return history.groupBy(*per, *STATION_DATE_KEYS).agg(
        F.sum("inverter_actual_power").alias("energy"), F.count("*").alias("readings")
    )


def merge_energy_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums from any split of the readings into totals per station and day."""
    return partial_sums.groupBy(STATION_DATE_KEYS).agg(
        F.sum("energy").alias("energy"), F.sum("readings").alias("readings")
    )
