"""Approximate daily fleet-wide metrics, computed from fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.clock import DEFAULT_LOOKBACK_DAYS
from gridshade.functions.values import all_not_null, is_positive
from gridshade.schemas import HISTORY_INVERTER_KEYS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A quantile's rank error is at most 1/accuracy of the day's reading count.
_QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def compute_hours_quantiles(inverter_day: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of equivalent hours over readings with production."""
    hours = F.col("inverter_actual_power") / F.col("device_capacity")
    quantiles = F.percentile_approx(hours, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        inverter_day.where(all_not_null("report_date"))
        .where(is_positive("inverter_actual_power") & is_positive("device_capacity"))
        .groupBy("report_date")
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def count_producing_inverters(
    inverter_day: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Estimate the distinct count of producing inverters for each day and its trailing window.

    One HyperLogLog sketch is built per day; window counts only merge these daily sketches.
    """
    daily_sketches = (
        inverter_day.where(all_not_null(*HISTORY_INVERTER_KEYS, "report_date"))
        .where(is_positive("inverter_actual_power"))
        .groupBy("report_date")
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64(*HISTORY_INVERTER_KEYS), _REGISTER_BITS).alias(
                "sketch"
            ),
        )
        # Union each sketch with itself, since an unmerged sketch's estimate depends on row order.
        .withColumn("sketch", F.hll_union("sketch", "sketch"))
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(F.date_add("report_date", "days_later").alias("report_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "inverters_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("inverters_window"),
        )
        .where(all_not_null("readings"))
    )
