"""Data quality checks, cross-source reconciliation and gap filling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.analytics import data_quality
from gridshade.analytics.irradiation_gaps import fill_irradiation_gaps
from gridshade.analytics.sensor_faults import detect_sensor_faults
from gridshade.clock import RunClock
from gridshade.operators.scope import is_inverter
from gridshade.queries.snapshot import SNAPSHOT_CLOCK
from gridshade.sources.tables import Sources

GAP_FILL_DAYS = 90


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, duplicate keys and invalid measures in each of the five sources."""
    return data_quality.profile_sources(Sources.from_folder(spark, data_dir))


def registry_reconciliation(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Find inverters whose registry entry doesn't match today's readings."""
    sources = Sources.from_folder(spark, data_dir)
    return data_quality.find_registry_mismatches(
        sources["device"].where(is_inverter()),
        sources["inverter_today"].where(F.col("data_date") == clock.today),
    )


def snapshot_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live store with the history on overlapping dates."""
    sources = Sources.from_folder(spark, data_dir)
    return data_quality.reconcile_live_with_history(
        sources["inverter_day"], sources["inverter_today"]
    )


def sensor_log_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each weather sensor's daily total with the logged irradiation."""
    sources = Sources.from_folder(spark, data_dir)
    return data_quality.reconcile_sensors_with_log(
        sources["irradiance_points"], sources["station_day"]
    )


def sensor_day_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a sensor was dead or stuck, reset late or spiked."""
    return detect_sensor_faults(
        Sources.from_folder(spark, data_dir)["irradiance_points"]
    )


def history_cache_drift(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Find station-days where the cached files have drifted from the source history."""
    sources = Sources.from_folder(spark, data_dir)
    return data_quality.measure_cache_drift(
        sources["history_cache_lines"], sources["inverter_day"], clock
    )


def irradiation_gap_fill(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = SNAPSHOT_CLOCK,
    days: int = GAP_FILL_DAYS,
) -> DataFrame:
    """Return each station's recent daily irradiation from the log, weather masts or benchmarks."""
    start_date = clock.today - timedelta(days=days)
    return fill_irradiation_gaps(
        Sources.from_folder(spark, data_dir), start_date, clock.yesterday
    )
