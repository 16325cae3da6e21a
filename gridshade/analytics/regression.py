"""Diagnostics for the regression quality checks applied to heavily curtailed stations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.functions.values import zero_if_null, total
from gridshade.operators.tiers import HEAVY
from gridshade.operators.yield_model import passes_gate
from gridshade.schemas import STATION_AS_OF_KEYS
from gridshade.settings import DEFAULT_SETTINGS, Settings


def find_fallback_stations(
    scored_candidates: DataFrame,
    tiers: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return heavily curtailed stations where no candidate passes the checks, with the `reason`."""
    candidate_stats = scored_candidates.groupBy(STATION_AS_OF_KEYS).agg(
        F.max("points").alias("points"),
        F.max("r_square").alias("r_square"),
        F.count_if("passes_gate").alias("passing"),
    )
    reason = (
        F.when(F.col("points").isNull(), "no_candidates")
        .when(F.col("r_square") > settings.min_r_square, "no_close_day")
        .otherwise("poor_fit")
    )
    return (
        tiers.where(F.col("tier") == HEAVY)
        .join(candidate_stats, STATION_AS_OF_KEYS, "left")
        .where(zero_if_null("passing") == 0)
        .select(
            *STATION_AS_OF_KEYS,
            "curtailed_days",
            zero_if_null("points").alias("candidates"),
            "r_square",
            reason.alias("reason"),
        )
    )


def sweep_thresholds(
    scored_candidates: DataFrame,
    min_r2_percents: Sequence[int] = (80, 90, 95),
    max_power_percents: Sequence[int] = (2, 5, 10),
    max_qx_percents: Sequence[int] = (2, 5, 10),
) -> DataFrame:
    """Count the heavily curtailed stations and candidates that pass each threshold combination."""
    threshold_names = ["min_r2_percent", "max_power_percent", "max_qx_percent"]
    combinations = product(min_r2_percents, max_power_percents, max_qx_percents)
    columns = zip(threshold_names, zip(*combinations, strict=True), strict=True)
    thresholds = F.inline(
        F.arrays_zip(*(F.lit(list(values)).alias(name) for name, values in columns))
    )
    passing_candidates = (
        scored_candidates.where(F.col("tier") == HEAVY)
        .select("*", thresholds)
        .where(passes_gate(*(F.col(name) / 100 for name in threshold_names)))
        .select(*threshold_names, "station_code", "copies")
    )
    threshold_grid = scored_candidates.sparkSession.range(1, numPartitions=1).select(
        thresholds
    )
    return (
        passing_candidates.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy(threshold_names)
        .agg(
            total("copies").alias("passing_rows"),
            F.count_distinct("station_code").alias("passing_stations"),
        )
    )
