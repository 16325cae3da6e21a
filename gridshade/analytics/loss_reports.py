"""Curtailment loss reports: breakdowns, sensitivity analysis and coverage audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridshade.clock import RunClock
from gridshade.functions.values import (
    all_not_null,
    finite_or_null,
    is_positive,
    zero_if_null,
    total,
)
from gridshade.operators import hours, loss
from gridshade.operators.rows import join_by_station
from gridshade.operators.scope import is_approved
from gridshade.operators.versions import VersionSpec
from gridshade.plans.estimate import Estimate
from gridshade.schemas import STATION_AS_OF_KEYS, INVERTER_KEYS, STATION_DATE_KEYS
from gridshade.scratch import materialize

NO_TIER = "none"
ALL = "all"

# Inverter losses are rounded to this precision for ranking, so near-equal values tie.
_LOSS_DECIMALS = 6


def compare_restated_losses(original: DataFrame, restated: DataFrame) -> DataFrame:
    """Full outer join a day's original and restated losses; a missing loss is null."""
    return original.withColumnRenamed("limit_power", "first_loss").join(
        restated.withColumnRenamed("limit_power", "restated_loss"),
        ["station_code", "loss_method", "report_date"],
        "full",
    )


def audit_coverage(estimate: Estimate, curtailed_stations: DataFrame) -> DataFrame:
    """Report whether each station curtailed today has a published loss and, if not, why."""
    predictions = (
        estimate.ratios.join(estimate.roles, INVERTER_KEYS)
        .where(all_not_null("hours_ratio", "registered_capacity"))
        .groupBy(STATION_AS_OF_KEYS)
        .agg(F.lit(True).alias("has_prediction"))
    )
    baselines = estimate.baseline_dates.groupBy(STATION_AS_OF_KEYS).agg(
        F.sum("places").alias("baseline_rows")
    )
    balances = estimate.inverter_terms.groupBy(STATION_AS_OF_KEYS).agg(
        hours.pooled_hours("benchmark_rows").alias("benchmark_hours"),
        loss.benchmark_balance().loss.alias("by_benchmark"),
        loss.capacity_balance(estimate.settings.pool_benchmarks).loss.alias(
            "by_capacity"
        ),
    )
    stations = curtailed_stations.withColumn("as_of", F.lit(estimate.clock.today))
    for station_metrics in (estimate.tiers, baselines, balances, predictions):
        stations = stations.join(station_metrics, STATION_AS_OF_KEYS, "left")

    has_capacity_loss = F.col("capacity_method") & is_positive("by_capacity")
    outcome = (
        F.when(is_positive("by_benchmark") | has_capacity_loss, "published")
        .when(F.col("tier").isNull(), "not_approved")
        .when(F.col("by_capacity").isNull(), "no_readings")
        .when(F.col("benchmark_hours").isNull(), "no_benchmark")
        .when(F.col("capacity_method") | F.col("has_prediction"), "no_loss")
        .when(F.col("baseline_rows").isNull(), "no_baseline")
        .otherwise("no_prediction")
    )
    return stations.select(
        "station_code",
        F.coalesce("tier", F.lit(NO_TIER)).alias("tier"),
        zero_if_null("baseline_rows").alias("baseline_rows"),
        outcome.alias("outcome"),
    )


def get_top_loss_inverters(estimate: Estimate, top_n: int = 5) -> DataFrame:
    """Return the `top_n` inverters by loss for each station with a benchmark-method loss."""
    terms = materialize(estimate.inverter_terms, "terms")
    stations = terms.groupBy(STATION_AS_OF_KEYS).agg(
        hours.pooled_hours("benchmark_rows").alias("benchmark_hours"),
        loss.benchmark_balance().loss.alias("station_loss"),
    )
    expected = zero_if_null(F.col("effective_capacity") * F.col("benchmark_hours"))
    ordinary_terms = terms.where("ordinary_rows > 0")
    stations_with_loss = stations.where(is_positive("station_loss"))
    inverters = join_by_station(
        ordinary_terms, stations_with_loss, STATION_AS_OF_KEYS
    ).select(
        *STATION_AS_OF_KEYS,
        "device_full_code",
        expected.alias("expected_energy"),
        F.col("counted_energy").alias("actual_energy"),
        (expected - F.col("counted_energy")).alias("inverter_loss"),
    )
    rounded_loss = F.round("inverter_loss", _LOSS_DECIMALS)
    rank_window = Window.partitionBy(STATION_AS_OF_KEYS).orderBy(
        rounded_loss.desc(), "device_full_code"
    )
    return (
        inverters.where(rounded_loss > 0)
        .withColumn("loss_rank", F.row_number().over(rank_window))
        .where(F.col("loss_rank") <= top_n)
        .select(
            *STATION_AS_OF_KEYS,
            "loss_rank",
            *inverters.drop(*STATION_AS_OF_KEYS).columns,
        )
    )


def split_loss_by_cause(estimate: Estimate) -> DataFrame:
    """Split each benchmark-method loss into curtailment and non-curtailment components.

    `throttled_loss` comes from producing inverters and `outage_loss` from those with no output.
    `unpredicted_energy` is the output of inverters with no prediction and offsets both losses.
    """
    is_predicted = F.col("effective_capacity").isNotNull()
    is_producing = F.col("energy") > 0
    return (
        estimate.inverter_terms.groupBy(STATION_AS_OF_KEYS)
        .agg(
            loss.benchmark_balance().loss.alias("limit_power"),
            zero_if_null(
                loss.benchmark_balance(is_predicted & is_producing).loss
            ).alias("throttled_loss"),
            zero_if_null(
                loss.benchmark_balance(is_predicted & ~is_producing).loss
            ).alias("outage_loss"),
            zero_if_null(loss.benchmark_balance(~is_predicted).actual).alias(
                "unpredicted_energy"
            ),
            F.count_if(is_predicted & ~is_producing).alias("idle_inverters"),
        )
        .where(is_positive("limit_power"))
    )


def roll_up_fleet_losses(losses: DataFrame, tiers: DataFrame) -> DataFrame:
    """Aggregate losses by tier and method, with subtotals and a grand total even for empty input."""
    dated_tiers = tiers.withColumnRenamed("as_of", "report_date")
    loss_cube = (
        losses.join(dated_tiers, STATION_DATE_KEYS, "left")
        .fillna({"tier": NO_TIER})
        .cube("tier", "loss_method")
        .agg(
            F.count_distinct("station_code").alias("stations"),
            F.sum("limit_power").alias("total_loss"),
            F.max("limit_power").alias("largest_loss"),
        )
    )
    # A cube over empty input has no grand total row, so union in a placeholder with null measures.
    placeholder_total = losses.sparkSession.range(1, numPartitions=1).select()
    measures = ["stations", "total_loss", "largest_loss"]
    return (
        loss_cube.unionByName(placeholder_total, allowMissingColumns=True)
        .fillna(ALL)
        .groupBy("tier", "loss_method")
        .agg(*(total(name).alias(name) for name in measures))
    )


def compare_methods(estimate: Estimate) -> DataFrame:
    """Compute each tiered station's energy balance by every method, regardless of eligibility."""
    balances = estimate.inverter_terms.groupBy(STATION_AS_OF_KEYS).agg(
        total(F.col("readings") * F.col("benchmark_rows")).alias("benchmark_rows"),
        loss.benchmark_balance().loss.alias("by_benchmark"),
        loss.capacity_balance(pool_benchmarks=False).loss.alias("by_capacity"),
        loss.capacity_balance(pool_benchmarks=True).loss.alias("by_pooled_capacity"),
    )
    return estimate.tiers.select(*STATION_AS_OF_KEYS, "tier").join(
        balances, STATION_AS_OF_KEYS
    )


def compare_reported_and_estimated(
    losses: DataFrame, station_day: DataFrame, clock: RunClock
) -> DataFrame:
    """Reconcile the latest approved operator-reported loss with the estimate where either is positive.

    If both methods produce a loss, the benchmark method takes precedence.
    """
    benchmark_loss = F.when(
        F.col("loss_method") == loss.BY_BENCHMARK, F.col("limit_power")
    )
    estimates = losses.groupBy(STATION_DATE_KEYS).agg(
        F.coalesce(F.max(benchmark_loss), F.max("limit_power")).alias("estimated_loss")
    )
    approved_reports = station_day.where(
        is_approved() & F.col("report_date").between(clock.first_day, clock.today)
    ).withColumn("reported_loss", F.abs(zero_if_null(finite_or_null("limit_power"))))
    latest_reports = VersionSpec(
        tuple(STATION_DATE_KEYS), ("loaded_at", "reported_loss")
    ).current(approved_reports)

    has_reported_loss = F.col("reported_loss") > 0
    has_estimated_loss = F.col("estimated_loss") > 0
    agreement = (
        F.when(has_reported_loss & has_estimated_loss, "both")
        .when(has_estimated_loss, "estimated_only")
        .otherwise("reported_only")
    )
    return (
        latest_reports.join(estimates, STATION_DATE_KEYS, "full")
        .where(has_reported_loss | has_estimated_loss)
        .select(
            *STATION_DATE_KEYS,
            "reported_loss",
            "estimated_loss",
            agreement.alias("agreement"),
            F.try_divide("estimated_loss", "reported_loss").alias("loss_ratio"),
        )
    )


def compute_baseline_sensitivity(estimate: Estimate) -> DataFrame:
    """Compute each station's benchmark balance range using leave-one-out over its baseline dates.

    A station has at most `nearest_days` trials. They are evaluated together using the estimate's
    operators, along with a control that excludes only the estimated day, which has no history.
    """
    trials = (
        estimate.baseline_dates.groupBy(STATION_AS_OF_KEYS)
        .agg(F.collect_set("report_date").alias("dates"))
        .where(F.array_size("dates") >= 2)
        .withColumn("left_out", F.explode(F.array_union("dates", F.array("as_of"))))
        .select(
            *STATION_AS_OF_KEYS,
            "left_out",
            F.array_contains("dates", F.col("left_out")).alias("is_trial"),
        )
    )
    trial_keys = trials.columns
    baseline_hours = join_by_station(
        estimate.ordinary_hours, trials, STATION_AS_OF_KEYS
    )
    ratios = hours.hours_ratios(
        baseline_hours.where("report_date <> left_out"), trial_keys
    )
    terms = loss.inverter_terms(
        join_by_station(estimate.output, trials, STATION_AS_OF_KEYS), ratios, trial_keys
    )
    trial_loss = F.when(F.col("is_trial"), F.col("limit_power"))
    full_baseline_loss = F.when(
        F.col("left_out") == F.col("as_of"), F.col("limit_power")
    )
    return (
        loss.benchmark_loss(terms, trial_keys)
        .groupBy(STATION_AS_OF_KEYS)
        .agg(
            F.count_if("is_trial").alias("baseline_dates"),
            F.max(full_baseline_loss).alias("limit_power"),
            F.min(trial_loss).alias("lowest_loss"),
            F.max(trial_loss).alias("highest_loss"),
        )
    )
