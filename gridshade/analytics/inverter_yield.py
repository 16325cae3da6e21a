"""Build the fleet's daily inverter yield table and use it to validate the estimation method.

The table has one row per inverter and date, so rows per inverter are bounded by the number of days.
Rows per station have no such bound, so they are only ever aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshade.functions.values import all_not_null, zero_if_null
from gridshade.operators.rows import (
    exact_median,
    join_by_station,
    join_by_station_day,
    join_preserving_partitioning,
    pack_by_period,
)
from gridshade.operators.runs import materialize_from_runs, unpacked
from gridshade.operators.scope import is_approved, is_curtailed, is_inverter
from gridshade.schemas import (
    BENCHMARK_FLAG,
    HISTORY_INVERTER_KEYS,
    INVERTER_KEYS,
    NON_BENCHMARK_FLAG,
    STATION_DATE_KEYS,
)
from gridshade.settings import DEFAULT_SETTINGS, Settings

BENCHMARK_ROLE = "benchmark"
ORDINARY_ROLE = "ordinary"
UNKNOWN_ROLE = "unknown"

# Physical upper bound in kWh/m² per day; larger values were logged in the wrong unit.
MAX_DAILY_IRRADIATION = 12

_READING_COLUMNS = ["report_date", "inverter_actual_power", "device_capacity"]


def compute_daily_yield(
    current_history: DataFrame,
    device: DataFrame,
    station_day: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute daily equivalent hours per producing inverter, with role, benchmark and log data.

    An inverter registered in both roles counts as a benchmark. `curtailed` and `irradiation` are
    null on days without an approved log row. The history may be plain rows or the output of
    `pack_by_period`.
    """
    # Both registry joins reuse one shuffle of the packed readings, so the history is deduplicated
    # once. A broadcast, or a null check implied by only one join, would repeat that for each join.
    packed = _build_reading_runs(current_history).where(
        all_not_null(*HISTORY_INVERTER_KEYS, *_READING_COLUMNS)
    )
    registry = device.hint("shuffle_hash")
    benchmark_days = producing_days(
        unpacked(
            filter_benchmark_inverters(packed, registry, settings), _READING_COLUMNS
        )
    )
    benchmark_hours = compute_daily_benchmark_hours(benchmark_days)
    station_days = benchmark_hours.join(
        summarize_station_log(station_day), STATION_DATE_KEYS, "full"
    )
    with_roles = join_preserving_partitioning(
        packed, get_inverter_roles(registry, settings), HISTORY_INVERTER_KEYS, "left"
    )
    joined = join_by_station_day(
        with_roles, station_days, "left", unpack=_READING_COLUMNS
    )
    station_columns = ["benchmark_hours", "curtailed", "irradiation"]
    return producing_days(joined, "inverter_role", *station_columns).select(
        *benchmark_days.columns,
        _equivalent_hours(),
        F.coalesce("inverter_role", F.lit(UNKNOWN_ROLE)).alias("inverter_role"),
        *station_columns,
    )


def compute_logged_yield(
    current_history: DataFrame, station_day: DataFrame
) -> DataFrame:
    """Return the `compute_daily_yield` rows for approved days, without role or benchmark hours.

    The history may be plain rows or the output of `pack_by_period`. Filters on the result are not
    pushed down to the scans, so apply date range filters to the inputs.
    """
    joined = join_by_station_day(
        _build_reading_runs(current_history),
        summarize_station_log(station_day),
        unpack=_READING_COLUMNS,
    )
    return producing_days(joined, "curtailed", "irradiation").select(
        "*", _equivalent_hours()
    )


def producing_days(
    current_history: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return readings with positive `energy` and `capacity`, including any `extra_columns`."""
    energy = F.col("inverter_actual_power")
    capacity = F.col("device_capacity")
    return current_history.where((energy > 0) & (capacity > 0)).select(
        *HISTORY_INVERTER_KEYS,
        "report_date",
        energy.alias("energy"),
        capacity.alias("capacity"),
        *extra_columns,
    )


def get_inverter_roles(
    device: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per registered inverter, with the history's join keys and `inverter_role`."""
    flag = F.col("template_machine")
    role = (
        F.when(F.bool_or(flag == BENCHMARK_FLAG), BENCHMARK_ROLE)
        .when(F.bool_or(flag == NON_BENCHMARK_FLAG), ORDINARY_ROLE)
        .otherwise(UNKNOWN_ROLE)
    )
    return (
        device.where(is_inverter(settings) & all_not_null(*INVERTER_KEYS))
        .groupBy("station_code", F.col("device_full_code").alias("device_code"))
        .agg(role.alias("inverter_role"))
    )


def filter_benchmark_inverters(
    history: DataFrame, device: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the history to benchmark inverters."""
    benchmarks = device.where(
        is_inverter(settings) & (F.col("template_machine") == BENCHMARK_FLAG)
    )
    benchmark_keys = (
        benchmarks.select(INVERTER_KEYS).distinct().toDF(*HISTORY_INVERTER_KEYS)
    )
    return join_preserving_partitioning(
        history, benchmark_keys, HISTORY_INVERTER_KEYS, "left_semi"
    )


def compute_daily_benchmark_hours(benchmark_days: DataFrame) -> DataFrame:
    """Compute `benchmark_hours` per station and day from the producing benchmark inverters."""
    hours = F.sum("energy") / F.sum("capacity")
    return benchmark_days.groupBy(STATION_DATE_KEYS).agg(hours.alias("benchmark_hours"))


def sanitize_irradiation(irradiation: Column) -> Column:
    """Return the daily irradiation in kWh/m² if it is in the valid range, otherwise null."""
    return F.when(
        (irradiation > 0) & (irradiation <= MAX_DAILY_IRRADIATION), irradiation
    )


def summarize_station_log(station_day: DataFrame) -> DataFrame:
    """Aggregate approved rows per station-day: any curtailment, and maximum valid irradiation."""
    irradiation = sanitize_irradiation(F.col("resource_value"))
    return (
        station_day.where(is_approved())
        .groupBy(STATION_DATE_KEYS)
        .agg(
            F.bool_or(is_curtailed()).alias("curtailed"),
            F.max(irradiation).alias("irradiation"),
        )
    )


def is_comparable() -> Column:
    """Check whether a yield row is for an ordinary inverter on a day with benchmark production."""
    return (F.col("inverter_role") == ORDINARY_ROLE) & F.col(
        "benchmark_hours"
    ).isNotNull()


def is_uncurtailed() -> Column:
    """Check whether a yield row's day is known to be uncurtailed."""
    return ~F.col("curtailed")


def backtest_benchmark_method(yields: DataFrame) -> DataFrame:
    """Compute the benchmark method's relative error per station on uncurtailed days.

    The true loss on these days is 0. Predictions are leave-one-out: each of an inverter's days is
    predicted from all its other days.
    """
    inverter_window = Window.partitionBy(HISTORY_INVERTER_KEYS)
    preceding = inverter_window.orderBy("report_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = inverter_window.orderBy(F.desc("report_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_other_days(name: str) -> Column:
        # Subtracting the current day from a total would lose precision when that day is a spike.
        return zero_if_null(F.sum(name).over(preceding)) + zero_if_null(
            F.sum(name).over(following)
        )

    ratio = F.try_divide(sum_other_days("own_hours"), sum_other_days("benchmark_hours"))
    errors = (
        yields.where(is_comparable() & is_uncurtailed())
        .withColumn("prediction", F.col("capacity") * F.col("benchmark_hours") * ratio)
        .where(all_not_null("prediction"))
        .groupBy(STATION_DATE_KEYS)
        .agg(((F.sum("prediction") - F.sum("energy")) / F.sum("energy")).alias("error"))
    )
    return errors.groupBy("station_code").agg(
        F.count("*").alias("tested_days"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.max(F.abs("error")).alias("worst_abs_error"),
    )


def measure_benchmark_throttling(benchmark_yields: DataFrame) -> DataFrame:
    """Compare each benchmark's yield per unit of irradiation on curtailed and uncurtailed days.

    The estimate assumes that benchmarks are not throttled; a `retained_share` well below 1 means
    losses are understated.
    """
    performance = F.col("own_hours") / F.col("irradiation")
    curtailed = F.col("curtailed")
    return (
        benchmark_yields.where(all_not_null("irradiation"))
        .groupBy(HISTORY_INVERTER_KEYS)
        .agg(
            F.count_if(curtailed).alias("curtailed_days"),
            F.count_if(is_uncurtailed()).alias("free_days"),
            F.median(F.when(curtailed, performance)).alias("curtailed_performance"),
            F.median(F.when(is_uncurtailed(), performance)).alias("free_performance"),
        )
        .where((F.col("curtailed_days") > 0) & (F.col("free_days") > 0))
        .withColumn(
            "retained_share", F.try_divide("curtailed_performance", "free_performance")
        )
    )


def compute_relative_performance(yields: DataFrame) -> DataFrame:
    """Compute each ordinary inverter's benchmark ratio, peer ratio and trend on uncurtailed days."""
    daily_ratio = F.try_divide("own_hours", "benchmark_hours")
    inverter_stats = materialize_from_runs(
        yields.where(is_comparable() & is_uncurtailed())
        .groupBy(HISTORY_INVERTER_KEYS)
        .agg(
            F.count("*").alias("free_days"),
            F.try_divide(F.avg("own_hours"), F.avg("benchmark_hours")).alias(
                "hours_ratio"
            ),
            F.regr_slope(daily_ratio, F.unix_date("report_date")).alias("daily_trend"),
        ),
        "inverters",
    )
    peer_medians = exact_median(
        inverter_stats, ["station_code"], "hours_ratio", "peer_median"
    )
    return join_by_station(
        inverter_stats, peer_medians, ["station_code"], "left"
    ).select(
        *HISTORY_INVERTER_KEYS,
        "free_days",
        "hours_ratio",
        F.try_divide("hours_ratio", "peer_median").alias("peer_ratio"),
        "daily_trend",
    )


def _build_reading_runs(current_history: DataFrame) -> DataFrame:
    return pack_by_period(
        current_history.select(*HISTORY_INVERTER_KEYS, *_READING_COLUMNS),
        HISTORY_INVERTER_KEYS,
    )


def _equivalent_hours() -> Column:
    return F.try_divide("energy", "capacity").alias("own_hours")
