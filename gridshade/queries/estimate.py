"""Queries for the loss estimate and its intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.analytics import regression
from gridshade.clock import RunClock
from gridshade.operators import baseline, history, hours, scope, tiers
from gridshade.operators.rows import explode_copies
from gridshade.plans.estimate import Estimate, latest_versions
from gridshade.plans.extract import Extract
from gridshade.queries.snapshot import SNAPSHOT_CLOCK, build_estimate
from gridshade.schemas import STATION_DATE_KEYS
from gridshade.settings import Settings
from gridshade.sources.tables import Sources, read_table


def curtailed_stations(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return stations curtailed in the lookback window, which define the extract's scope."""
    return Sources.from_folder(spark, data_dir).curtailed_stations(clock)


def clean_history(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return inverter readings in the lookback window that show production."""
    return history.clean_history(read_table(spark, data_dir, "inverter_day"), clock)


def curtailment_tiers(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the curtailed day count and curtailment tier per station."""
    log = scope.approved_log(read_table(spark, data_dir, "station_day"), clock)
    return tiers.curtailment_tiers(log, clock).drop("as_of")


def station_energy(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return daily energy per station in the lookback window."""
    return build_estimate(spark, data_dir, clock).station_energy


def candidate_days(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compare curtailed stations' uncurtailed days with today's irradiation from each sensor."""
    extract = Extract(Sources.from_folder(spark, data_dir), clock)
    return Estimate(extract, clock).candidates.drop("as_of")


def yield_model(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Fit a linear regression of daily energy on irradiation per heavily curtailed station."""
    models = build_estimate(spark, data_dir, clock).yield_lines
    return models.select("station_code", "points", "slope", "intercept", "r_square")


def yield_model_residuals(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the prediction, residual and `passes_gate` flag for each heavy-tier candidate."""
    return explode_copies(
        build_estimate(spark, data_dir, clock).scored_candidates
    ).select(
        *STATION_DATE_KEYS,
        "energy",
        "qx_deviation",
        "r_square",
        "predict_power",
        "power_deviation",
        "passes_gate",
    )


def best_fit_day(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the baseline day of each heavy-tier station that meets the regression thresholds."""
    selected_days = _filter_baseline_by_rule(
        build_estimate(spark, data_dir, clock), baseline.BEST_FIT
    )
    return selected_days.select(*STATION_DATE_KEYS, "r_square", "power_deviation")


def regression_fallback(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return heavily curtailed stations that fail the regression thresholds, with the reason."""
    estimate = build_estimate(spark, data_dir, clock)
    return regression.find_fallback_stations(
        estimate.scored_contenders, estimate.tiers
    ).drop("as_of")


def nearest_days(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the seven baseline selections per station that uses the nearest-irradiation rule."""
    selected_days = _filter_baseline_by_rule(
        build_estimate(spark, data_dir, clock), baseline.NEAREST
    )
    return baseline.explode_baseline_picks(selected_days).select(
        "station_code", "pick_no", "report_date", "qx_deviation"
    )


def similar_or_latest_day(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the baseline day and selection rule for each lightly curtailed station."""
    selected_days = build_estimate(spark, data_dir, clock).light_baseline
    return selected_days.select(*STATION_DATE_KEYS, "pick_rule")


def baseline_days(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return all stations' baseline days, with one row for each time a date was selected."""
    selected_days = build_estimate(spark, data_dir, clock).baseline
    return baseline.explode_baseline_picks(selected_days).select(
        *STATION_DATE_KEYS, "baseline_type"
    )


def benchmark_hours_history(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return benchmark inverters' equivalent hours on the baseline days."""
    readings = build_estimate(spark, data_dir, clock).baseline_readings
    return hours.benchmark_hours_history(readings).drop("as_of")


def ordinary_hours_history(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return ordinary inverters' equivalent hours on the baseline days, with benchmark hours."""
    return explode_copies(build_estimate(spark, data_dir, clock).ordinary_hours).select(
        "station_code",
        "device_full_code",
        "report_date",
        "own_hours",
        "benchmark_hours",
    )


def benchmark_hours_today(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return benchmark inverters' equivalent hours for today, per curtailed station."""
    return build_estimate(spark, data_dir, clock).benchmarks_today.drop("as_of")


def expected_generation(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return today's expected generation per ordinary inverter, assuming no curtailment."""
    return build_estimate(spark, data_dir, clock).expected_generation.drop("as_of")


def benchmark_loss(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the net loss per station by the benchmark method, including gains."""
    return _select_balances(build_estimate(spark, data_dir, clock).benchmark_loss)


def capacity_loss(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the net loss per always-curtailed station by the capacity method, including gains."""
    return _select_balances(build_estimate(spark, data_dir, clock).capacity_loss)


def capacity_loss_pooled(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Apply the capacity method with each station's benchmark inverters pooled before scaling."""
    estimate = build_estimate(spark, data_dir, clock, Settings(pool_benchmarks=True))
    return _select_balances(estimate.capacity_loss)


def curtailment_loss(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return the energy each station lost to curtailment today, by both methods."""
    return build_estimate(spark, data_dir, clock).losses


def curtailment_loss_single_sensor(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return today's losses using only each station's highest sensor irradiation."""
    return build_estimate(spark, data_dir, clock, Settings(single_sensor=True)).losses


def curtailment_loss_latest_versions(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return today's losses using only the latest version of each source record."""
    return Estimate.of(
        latest_versions(Sources.from_folder(spark, data_dir), clock), clock
    ).losses


def curtailment_loss_corrected(
    spark: SparkSession, data_dir: str, clock: RunClock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return today's losses without double counting: latest versions, one sensor, pooled benchmarks."""
    sources = latest_versions(Sources.from_folder(spark, data_dir), clock)
    return Estimate.of(
        sources, clock, Settings(pool_benchmarks=True, single_sensor=True)
    ).losses


def _filter_baseline_by_rule(estimate: Estimate, rule: str) -> DataFrame:
    return estimate.baseline.where(F.col("pick_rule") == rule)


def _select_balances(losses: DataFrame) -> DataFrame:
    report_date = F.col("as_of").alias("report_date")
    return losses.select(
        "station_code", report_date, "expected_energy", "actual_energy", "limit_power"
    )
