"""Reports on estimated losses and operator-logged curtailment."""

from pyspark.sql import DataFrame, SparkSession

from gridshade.analytics import log_trends, loss_reports, regression
from gridshade.clock import RunClock
from gridshade.concurrency import run_concurrently
from gridshade.plans.estimate import Estimate, sources_as_of
from gridshade.queries.snapshot import (
    REPLAYED_DAYS,
    SNAPSHOT_CLOCK,
    read_current_history,
    build_estimate,
)
from gridshade.schemas import STATION_DATE_KEYS
from gridshade.sources.tables import Sources, read_table

TRACKED_DAYS = 30
RESTATED_DAYS_AGO = 2


def loss_restatement(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = SNAPSHOT_CLOCK,
    days_ago: int = RESTATED_DAYS_AGO,
) -> DataFrame:
    """Compare a past day's point-in-time losses with those recomputed from current data."""
    sources = Sources.from_folder(spark, data_dir)
    past_clock = clock.earlier(days=days_ago)
    original, restated = run_concurrently(
        spark,
        lambda: Estimate.of(sources_as_of(sources, past_clock.now), past_clock).losses,
        lambda: Estimate.of(sources, past_clock).losses,
    )
    return loss_reports.compare_restated_losses(original, restated)


def loss_coverage_audit(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Report whether each curtailed station has a loss estimate today, and the reason if not."""
    sources = Sources.from_folder(spark, data_dir)
    estimate = Estimate.of(sources, clock)
    return loss_reports.audit_coverage(estimate, sources.curtailed_stations(clock))


def regression_gate_sweep(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Count the heavily curtailed stations that qualify under different regression thresholds."""
    return regression.sweep_thresholds(
        build_estimate(spark, data_dir, clock).scored_candidates
    )


def inverter_loss_ranking(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return today's top five inverters by loss for each station with a benchmark-method loss."""
    return loss_reports.get_top_loss_inverters(
        build_estimate(spark, data_dir, clock)
    ).drop("as_of")


def loss_by_cause(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Split each benchmark-method loss into throttling and inverter outage."""
    return loss_reports.split_loss_by_cause(
        build_estimate(spark, data_dir, clock)
    ).drop("as_of")


def fleet_loss_rollup(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Roll up today's fleet loss by tier and method, with subtotals and a grand total."""
    estimate = build_estimate(spark, data_dir, clock)
    return loss_reports.roll_up_fleet_losses(estimate.losses, estimate.tiers)


def loss_method_comparison(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compare the benchmark, capacity and pooled-capacity balances for each tiered station."""
    return loss_reports.compare_methods(build_estimate(spark, data_dir, clock)).drop(
        "as_of"
    )


def reported_vs_estimated_loss(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = SNAPSHOT_CLOCK,
    days: int = REPLAYED_DAYS,
) -> DataFrame:
    """Compare logged and estimated losses over the last `days` days."""
    sources = Sources.from_folder(spark, data_dir)
    span_clock = clock.spanning(days)
    losses = Estimate.of(sources, span_clock).losses
    return loss_reports.compare_reported_and_estimated(
        losses, sources["station_day"], span_clock
    )


def loss_baseline_sensitivity(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compute leave-one-out sensitivity of each station's benchmark balance to baseline dates."""
    return loss_reports.compute_baseline_sensitivity(
        build_estimate(spark, data_dir, clock)
    ).drop("as_of")


def rolling_tiers(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = SNAPSHOT_CLOCK,
    days: int = TRACKED_DAYS,
) -> DataFrame:
    """Return each station's tier and previous-day tier for each of the last `days` days."""
    station_day = read_table(spark, data_dir, "station_day")
    return log_trends.compute_rolling_tiers(station_day, clock.spanning(days))


def curtailment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive curtailed days for each station."""
    return log_trends.find_curtailment_periods(
        read_table(spark, data_dir, "station_day")
    )


def monthly_curtailment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logged curtailment as a fraction of potential energy, per station and month."""
    return log_trends.monthly_curtailment_rate(
        read_table(spark, data_dir, "station_day"),
        read_current_history(spark, data_dir, together=STATION_DATE_KEYS),
    )
