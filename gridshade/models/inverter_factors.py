"""Factorize inverter hours into a per-inverter factor times a daily station level.

This needs no benchmarks and handles missing days, so it can identify new benchmark candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.analytics.inverter_yield import is_uncurtailed
from gridshade.functions.values import array_sum, collect_ordered_list
from gridshade.operators.runs import materialize_from_runs, pack_runs
from gridshade.schemas import DOUBLE, HISTORY_INVERTER_KEYS, LONG, TEXT, table_schema
from gridshade.scratch import materialize

FACTORS = table_schema(
    station_code=LONG, device_code=TEXT, free_days=LONG, factor=DOUBLE
)

SWEEPS = 10
MAX_INVERTERS_PER_TASK = 5000


def inverter_factors(
    yields: DataFrame,
    sweeps: int = SWEEPS,
    max_inverters_per_task: int = MAX_INVERTERS_PER_TASK,
) -> DataFrame:
    """Estimate each inverter's factor with `sweeps` alternating updates on uncurtailed days.

    Factors start at 1. Each sweep sets every day's level to its total hours divided by the summed
    factors of the inverters present, then sets every factor to the inverter's total hours divided
    by the summed levels of its days. Factors are normalized to a mean of 1 per station. Sweeps
    preserve scale, so normalizing once at the end is equivalent to normalizing after each sweep.

    A station with up to `max_inverters_per_task` inverters is solved within a single task.
    Larger stations stay distributed and are solved with joins, which gives the same result.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    readings = yields.where(is_uncurtailed()).select(
        *HISTORY_INVERTER_KEYS, F.unix_date("report_date").alias("day"), "own_hours"
    )
    inverters = materialize_from_runs(
        pack_runs(readings, HISTORY_INVERTER_KEYS)
        .groupBy(HISTORY_INVERTER_KEYS)
        .agg(F.flatten(F.collect_list(F.arrays_zip("day", "own_hours"))).alias("days")),
        "inverters",
    )
    num_blocks = F.ceil(F.count("*") / max_inverters_per_task).alias("blocks")
    large_stations = materialize(
        inverters.groupBy("station_code").agg(num_blocks).where("blocks > 1"), "large"
    )
    if large_stations.isEmpty():
        return _sweep_within_tasks(inverters, sweeps)
    large_station_inverters = inverters.join(large_stations, "station_code")
    small_station_inverters = inverters.join(
        large_stations, "station_code", "left_anti"
    )
    return _sweep_within_tasks(small_station_inverters, sweeps).unionByName(
        _sweep_by_joins(large_station_inverters, sweeps)
    )


def _sweep_within_tasks(inverters: DataFrame, sweeps: int) -> DataFrame:
    column_names = FACTORS.names

    # Nested so that it is pickled by value and executors don't need this package installed.
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_inverters = batch["inverters"].flatten()
            readings = batch_inverters.field("days").flatten()
            station_idx = batch["inverters"].value_parent_indices().to_numpy()
            inverter_idx = (
                batch_inverters.field("days").value_parent_indices().to_numpy()
            )
            days, day_idx = np.unique(
                readings.field("day").to_numpy(), return_inverse=True
            )
            _, level_idx = np.unique(
                station_idx[inverter_idx] * len(days) + day_idx, return_inverse=True
            )

            hours = readings.field("own_hours").to_numpy()
            day_hours = np.bincount(level_idx, hours)
            inverter_hours = np.bincount(inverter_idx, hours)
            factors = np.ones(len(batch_inverters))
            for _ in range(sweeps):
                levels = day_hours / np.bincount(level_idx, factors[inverter_idx])
                factors = inverter_hours / np.bincount(inverter_idx, levels[level_idx])
            factors /= (np.bincount(station_idx, factors) / np.bincount(station_idx))[
                station_idx
            ]

            keys = [
                batch["station_code"].take(station_idx),
                batch_inverters.field("device_code"),
            ]
            yield pa.record_batch(
                [*keys, np.bincount(inverter_idx), factors], column_names
            )

    stations = inverters.groupBy("station_code").agg(
        F.collect_list(F.struct("device_code", "days")).alias("inverters")
    )
    return stations.mapInArrow(solve, FACTORS)


def _sweep_by_joins(inverters: DataFrame, sweeps: int) -> DataFrame:
    """Run the sweeps as joins, salting each station into `blocks` buckets to limit key skew."""
    station_keys = ["station_code", "blocks"]

    def salted_join(df: DataFrame, per_station: DataFrame) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        per_block = materialize(per_station.withColumn("block", block_ids), "per-block")
        return df.join(per_block, [*station_keys, "block"])

    salted = inverters.withColumn("block", F.pmod(F.xxhash64("device_code"), "blocks"))
    calendars = (
        salted.select(*station_keys, F.explode("days.day").alias("day"))
        .groupBy(station_keys)
        .agg(F.sort_array(F.collect_set("day")).alias("calendar"))
    )
    day_indices = F.transform(
        "days.day", lambda day: F.array_position("calendar", day).cast("int") - 1
    )
    indexed = materialize(
        salted_join(salted, calendars).select(
            *station_keys,
            "block",
            "device_code",
            day_indices.alias("slots"),
            F.col("days.own_hours").alias("hours"),
            array_sum("days.own_hours").alias("summed_hours"),
        ),
        "indexed",
    )

    summed_levels = array_sum(
        F.transform("slots", lambda day_idx: F.get("levels", day_idx))
    )
    factors = indexed.withColumn("factor", F.lit(1.0))
    for _ in range(sweeps):
        levels = (
            factors.select(
                *station_keys,
                "factor",
                "hours",
                F.posexplode("slots").alias("at", "slot"),
            )
            .groupBy(*station_keys, "slot")
            .agg((F.sum(F.get("hours", "at")) / F.sum("factor")).alias("level"))
            .groupBy(station_keys)
            .agg(collect_ordered_list("level", by="slot").alias("levels"))
        )
        factors = salted_join(indexed, levels).withColumn(
            "factor", F.col("summed_hours") / summed_levels
        )

    means = factors.groupBy(station_keys).agg(F.avg("factor").alias("mean_factor"))
    return salted_join(factors, means).select(
        *HISTORY_INVERTER_KEYS,
        F.array_size("slots").cast("bigint").alias("free_days"),
        (F.col("factor") / F.col("mean_factor")).alias("factor"),
    )
