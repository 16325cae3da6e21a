"""Queries for inverter yield, outages and capacity over the full history."""

from pyspark.sql import DataFrame, SparkSession

from gridshade.analytics import fleet_sketches, inverter_timeline, inverter_yield
from gridshade.queries.snapshot import read_current_history
from gridshade.sources.tables import read_table


def inverter_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table of daily hours, role, benchmarks and log state per inverter."""
    return inverter_yield.compute_daily_yield(
        read_current_history(spark, data_dir, in_runs=True),
        read_table(spark, data_dir, "device"),
        read_table(spark, data_dir, "station_day"),
    )


def inverter_capacity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inverter's capacity history, which the registry does not track."""
    return inverter_timeline.build_capacity_periods(
        read_current_history(spark, data_dir)
    )


def inverter_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an inverter had no output while its station was producing."""
    return inverter_timeline.find_outage_periods(read_current_history(spark, data_dir))


def inverter_relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ordinary inverter with its benchmarks and peers, and flag degradation."""
    return inverter_yield.compute_relative_performance(
        inverter_daily_yield(spark, data_dir)
    )


def benchmark_method_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the benchmark method's error per station on uncurtailed days."""
    return inverter_yield.backtest_benchmark_method(
        inverter_daily_yield(spark, data_dir)
    )


def benchmark_throttling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether benchmark inverters yield less on curtailed days, which should never happen."""
    history = inverter_yield.filter_benchmark_inverters(
        read_current_history(spark, data_dir), read_table(spark, data_dir, "device")
    )
    yields = inverter_yield.compute_logged_yield(
        history, read_table(spark, data_dir, "station_day")
    )
    return inverter_yield.measure_benchmark_throttling(yields)


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily fleet-wide quantiles of equivalent hours, as a reference for readings."""
    return fleet_sketches.compute_hours_quantiles(
        read_table(spark, data_dir, "inverter_day")
    )


def approx_producing_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct producing inverter count for each day and its lookback window."""
    return fleet_sketches.count_producing_inverters(
        read_table(spark, data_dir, "inverter_day")
    )
