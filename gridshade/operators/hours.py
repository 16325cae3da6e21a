"""Equivalent hours (energy per unit of capacity) of benchmark and ordinary inverters.

Capacity comes from three sources that are never mixed: the history for baseline days, the live
readings for today, and the registry for expected energy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.functions.values import all_not_null, column, total, weighted_mean
from gridshade.operators.bloom import BloomFilter
from gridshade.operators.rows import join_by_station
from gridshade.schemas import (
    BENCHMARK_FLAG,
    STATION_AS_OF_KEYS,
    INVERTER_KEYS,
    NON_BENCHMARK_FLAG,
    STATION_DATE_KEYS,
)
from gridshade.sizes import fits_broadcast


def inverter_roles(registry: DataFrame) -> DataFrame:
    """Aggregate the registry to one row per inverter, with total and per-role row counts."""
    role_flag = F.col("template_machine")
    return (
        registry.where(all_not_null(*INVERTER_KEYS))
        .groupBy(INVERTER_KEYS)
        .agg(
            F.count("*").alias("registry_rows"),
            F.count_if(role_flag == BENCHMARK_FLAG).alias("benchmark_rows"),
            F.count_if(role_flag == NON_BENCHMARK_FLAG).alias("ordinary_rows"),
            F.sum("device_capacity").alias("registered_capacity"),
        )
    )


def baseline_readings(
    history: DataFrame, dates: DataFrame, roles: DataFrame
) -> DataFrame:
    """Return registered inverters' clean readings on baseline days, with each day's `places`.

    Only a few of a station's sixty days are needed, so the history is filtered before the shuffle:
    by a join with the materialized `dates` if they can be broadcast, otherwise by a Bloom filter.
    The remaining rows are shuffled once by inverter, or not at all if already bucketed that way.
    """
    past_dates = dates.where(F.col("report_date") < F.col("as_of"))
    if fits_broadcast(past_dates):
        readings = history.join(past_dates, STATION_DATE_KEYS).join(
            roles, INVERTER_KEYS
        )
    else:
        prefiltered = BloomFilter.of(past_dates, STATION_DATE_KEYS).sieve(history)
        readings = _join_through_inverters(prefiltered, past_dates, roles)
    return readings.select(
        *STATION_AS_OF_KEYS,
        "device_full_code",
        "report_date",
        F.col("inverter_actual_power").alias("energy"),
        F.col("device_capacity").alias("capacity"),
        "places",
        "benchmark_rows",
        "ordinary_rows",
    )


def pooled_hours(weight: Column | str) -> Column:
    """Build an aggregate of total `energy` divided by total `capacity`, both weighted by `weight`."""
    return F.try_divide(
        _weighted_total("energy", weight), _weighted_total("capacity", weight)
    )


def benchmark_hours_history(readings: DataFrame) -> DataFrame:
    """Compute the benchmark inverters' pooled hours on each baseline day."""
    weight = F.col("benchmark_rows") * F.col("places")
    return _aggregate_benchmarks(readings, [*STATION_AS_OF_KEYS, "report_date"], weight)


def ordinary_hours_history(readings: DataFrame) -> DataFrame:
    """Join ordinary inverters' baseline hours to the benchmark hours; `copies` is the row weight."""
    ordinary_hours = readings.where(F.col("ordinary_rows") > 0).select(
        *STATION_AS_OF_KEYS,
        "device_full_code",
        "report_date",
        F.try_divide("energy", "capacity").alias("own_hours"),
        (F.col("places") * F.col("ordinary_rows")).alias("copies"),
    )
    benchmarks = benchmark_hours_history(readings).drop("energy", "capacity")
    return join_by_station(
        ordinary_hours, benchmarks, [*STATION_AS_OF_KEYS, "report_date"], "left"
    )


def hours_ratios(
    ordinary_hours: DataFrame, group_keys: Sequence[str] = STATION_AS_OF_KEYS
) -> DataFrame:
    """Compute each ordinary inverter's hours relative to the benchmarks on uncurtailed days.

    This is a ratio of two means, each over its own non-null days, not a mean of ratios.
    """
    ratio = F.try_divide(
        weighted_mean("own_hours", "copies"), weighted_mean("benchmark_hours", "copies")
    )
    return ordinary_hours.groupBy(*group_keys, "device_full_code").agg(
        ratio.alias("hours_ratio"), F.sum("copies").alias("baseline_readings")
    )


def inverter_output(readings: DataFrame, roles: DataFrame) -> DataFrame:
    """Aggregate live readings to one row per inverter and estimated day, and join the roles.

    Null energy and null capacity are independently treated as 0. The role columns are null for
    unregistered inverters.
    """
    return (
        readings.where(all_not_null("station_code"))
        .groupBy(F.col("report_date").alias("as_of"), *INVERTER_KEYS)
        .agg(
            F.count("*").alias("readings"),
            total("daily_gen").alias("energy"),
            total("device_capacity").alias("capacity"),
            total(F.try_divide("daily_gen", "device_capacity")).alias("summed_hours"),
        )
        .join(roles, INVERTER_KEYS, "left")
    )


def benchmark_hours_today(output: DataFrame) -> DataFrame:
    """Compute the benchmark inverters' pooled hours on the estimated day."""
    return _aggregate_benchmarks(output, STATION_AS_OF_KEYS, "benchmark_rows")


def expected_generation(
    ratios: DataFrame, benchmarks_today: DataFrame, registry: DataFrame
) -> DataFrame:
    """Estimate each ordinary inverter's uncurtailed energy, with one row per registry row."""
    expected = (
        F.col("hours_ratio") * F.col("benchmark_hours") * F.col("device_capacity")
    )
    return join_by_station(
        ratios.join(registry, INVERTER_KEYS),
        benchmarks_today,
        STATION_AS_OF_KEYS,
        "left",
    ).select(
        *STATION_AS_OF_KEYS,
        "device_full_code",
        "hours_ratio",
        expected.alias("expected_energy"),
    )


def _join_through_inverters(
    history: DataFrame, dates: DataFrame, roles: DataFrame
) -> DataFrame:
    """Attach each station's few baseline days to `roles`, so the history needs only one join."""
    baseline_days = F.collect_list(
        F.struct("as_of", F.col("report_date").alias("baseline_date"), "places")
    )
    baselines = dates.groupBy("station_code").agg(baseline_days.alias("baseline"))
    return (
        history.join(join_by_station(roles, baselines, ["station_code"]), INVERTER_KEYS)
        .select("*", F.inline("baseline"))
        .where(F.col("report_date") == F.col("baseline_date"))
    )


def _aggregate_benchmarks(
    df: DataFrame, keys: list[str], weight: Column | str
) -> DataFrame:
    return (
        df.where(F.col("benchmark_rows") > 0)
        .groupBy(keys)
        .agg(
            _weighted_total("energy", weight).alias("energy"),
            _weighted_total("capacity", weight).alias("capacity"),
            pooled_hours(weight).alias("benchmark_hours"),
        )
    )


def _weighted_total(col_name: str, weight: Column | str) -> Column:
    return total(F.col(col_name) * column(weight))
