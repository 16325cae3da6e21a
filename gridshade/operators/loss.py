"""The benchmark and capacity methods for estimating a station's loss from today's inverter output.

Both are plain sums over inverters, so partial aggregation keeps a very large station from landing
on a single task. They are defined as aggregate expressions so that one pass can compute both.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.functions.values import is_positive, zero_if_null, shortfall
from gridshade.operators.hours import pooled_hours
from gridshade.schemas import STATION_AS_OF_KEYS
from gridshade.settings import DEFAULT_SETTINGS, Settings

BY_BENCHMARK = "benchmark"
BY_CAPACITY = "capacity"


class EnergyBalance(NamedTuple):
    """A station's expected and actual energy, as aggregates over its inverters."""

    expected: Column
    actual: Column

    @property
    def loss(self) -> Column:
        """The lost energy; negative for a gain."""
        return shortfall(self.expected, self.actual)

    def columns(self) -> list[Column]:
        """Return expected, actual and lost energy, aliased to their output column names."""
        return [
            self.expected.alias("expected_energy"),
            self.actual.alias("actual_energy"),
            self.loss.alias("limit_power"),
        ]


def inverter_terms(
    output: DataFrame, ratios: DataFrame, group_keys: Sequence[str] = STATION_AS_OF_KEYS
) -> DataFrame:
    """Add each ordinary inverter's benchmark method terms to today's output.

    Expected energy is `effective_capacity` times today's benchmark hours, and actual energy is
    `counted_energy`. A reading counts once per ordinary registry row. If the inverter has baseline
    readings, that count is multiplied by its registry rows, each of which adds expected energy.
    """
    ordinary_rows = F.when(F.col("ordinary_rows") > 0, F.col("ordinary_rows"))
    registry_weight = F.when(
        F.col("baseline_readings") > 0, F.col("registry_rows")
    ).otherwise(1)
    scaled_capacity = F.col("hours_ratio") * F.col("registered_capacity")
    return output.join(ratios, [*group_keys, "device_full_code"], "left").withColumns(
        {
            "effective_capacity": scaled_capacity * F.col("readings") * ordinary_rows,
            "counted_energy": F.col("energy") * ordinary_rows * registry_weight,
        }
    )


def benchmark_balance(condition: Column | None = None) -> EnergyBalance:
    """Build the benchmark method's balance over inverter terms; null if no ordinary inverter reports.

    An inverter with no expected energy still contributes its actual energy, which lowers the loss.
    `condition` restricts the balance to a subset of the ordinary inverters.
    """

    def filtered_sum(col_name: str) -> Column:
        return F.sum(
            col_name if condition is None else F.when(condition, F.col(col_name))
        )

    expected = pooled_hours("benchmark_rows") * filtered_sum("effective_capacity")
    return EnergyBalance(zero_if_null(expected), filtered_sum("counted_energy"))


def capacity_balance(pool_benchmarks: bool) -> EnergyBalance:
    """Build the capacity method's balance over the output of all inverters, registered or not.

    Each benchmark is scaled to the station's total capacity and the results are summed. With
    `pool_benchmarks`, the benchmarks are pooled and scaled once instead.
    """
    registry_weight = F.coalesce("registry_rows", F.lit(1))
    if pool_benchmarks:
        hours = pooled_hours("benchmark_rows")
    else:
        hours = F.sum(F.col("summed_hours") * F.col("benchmark_rows"))
    expected = F.sum(F.col("capacity") * registry_weight) * hours
    return EnergyBalance(
        zero_if_null(expected), F.sum(F.col("energy") * registry_weight)
    )


def benchmark_loss(
    terms: DataFrame, group_keys: Sequence[str] = STATION_AS_OF_KEYS
) -> DataFrame:
    """Compute expected minus actual energy over each station's ordinary inverters reporting today."""
    balances = terms.groupBy(*group_keys).agg(*benchmark_balance().columns())
    return balances.where(F.col("actual_energy").isNotNull())


def capacity_loss(
    output: DataFrame, tiers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the balance of always-curtailed stations, which needs no baseline days."""
    balances = output.groupBy(STATION_AS_OF_KEYS).agg(
        *capacity_balance(settings.pool_benchmarks).columns()
    )
    return balances.join(
        tiers.where("capacity_method").select(STATION_AS_OF_KEYS), STATION_AS_OF_KEYS
    )


def positive_losses(
    terms: DataFrame, tiers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each method's positive losses. Gains are dropped, and the methods are never merged."""
    balances = terms.groupBy(STATION_AS_OF_KEYS).agg(
        benchmark_balance().loss.alias("by_benchmark"),
        capacity_balance(settings.pool_benchmarks).loss.alias("by_capacity"),
    )
    loss_by_method = F.create_map(
        F.lit(BY_BENCHMARK),
        "by_benchmark",
        F.lit(BY_CAPACITY),
        F.when(F.col("capacity_method"), F.col("by_capacity")),
    )
    return (
        balances.join(tiers.where("capacity_method"), STATION_AS_OF_KEYS, "left")
        .select(
            *STATION_AS_OF_KEYS,
            F.explode(loss_by_method).alias("loss_method", "limit_power")
        )
        .where(is_positive("limit_power"))
        .select(
            "station_code",
            "loss_method",
            F.col("as_of").alias("report_date"),
            "limit_power",
        )
    )
