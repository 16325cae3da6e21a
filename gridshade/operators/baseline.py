"""Select the uncurtailed baseline days to compare with a station's curtailed day.

| tier   | rule                                              | fallback            |
| ------ | ------------------------------------------------- | ------------------- |
| light  | the day most similar to today, if similar enough  | the latest day      |
| medium | the days nearest to today in irradiation          |                     |
| heavy  | the best-fitting day where `passes_gate` is true  | the medium rule     |
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshade.operators.tiers import HEAVY, LIGHT
from gridshade.schemas import STATION_AS_OF_KEYS
from gridshade.settings import DEFAULT_SETTINGS, Settings

SIMILAR = "similar"
LATEST = "latest"
NEAREST = "nearest"
BEST_FIT = "best_fit"

# The baseline type code that reports use for each rule.
BASELINE_TYPES = {SIMILAR: 0, LATEST: 0, NEAREST: 7, BEST_FIT: 30}

# Residuals equal to this many decimal places are treated as ties.
_RESIDUAL_DECIMALS = 9


def select_baseline_days(
    candidates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each station's baseline from its scored candidates, which must include its `tier`.

    Each candidate is ranked under the best rule it qualifies for, and a tier's primary rule ranks
    ahead of its fallback. The top-ranked candidate therefore determines the station's rule, and a
    single top-k covers all tiers. Spark applies that top-k per partition before the shuffle.

    Each returned row fills `places` positions in the station's baseline, starting at `first_place`.
    """
    rank_window = Window.partitionBy(STATION_AS_OF_KEYS).orderBy(
        "is_fallback",
        F.asc_nulls_last("distance"),
        "is_dark",
        "date_order",
        "power_deviation",
    )
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    top_candidates = (
        candidates.withColumn("pick_rule", _best_rule(settings))
        .withColumns(_sort_keys())
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= settings.nearest_days)
    )
    uses_nearest_rule = F.first("pick_rule").over(cumulative_window) == NEAREST
    with_quota = top_candidates.withColumns(
        {
            "quota": F.when(uses_nearest_rule, settings.nearest_days).otherwise(1),
            "taken": F.sum("copies").over(cumulative_window) - F.col("copies"),
        }
    )
    remaining_quota = F.col("quota") - F.col("taken")
    type_by_rule = F.create_map(
        [F.lit(item) for pair in BASELINE_TYPES.items() for item in pair]
    )
    return with_quota.where(remaining_quota > 0).select(
        *STATION_AS_OF_KEYS,
        "report_date",
        "pick_rule",
        type_by_rule[F.col("pick_rule")].alias("baseline_type"),
        (F.col("taken") + 1).cast("int").alias("first_place"),
        F.least("copies", remaining_quota).cast("int").alias("places"),
        "qx_deviation",
        "r_square",
        "power_deviation",
    )


def explode_baseline_picks(baseline: DataFrame) -> DataFrame:
    """Explode a baseline to one row per pick, numbered from 1 per station as `pick_no`."""
    last_pick_no = F.col("first_place") + F.col("places") - 1
    return baseline.withColumn(
        "pick_no", F.explode(F.sequence("first_place", last_pick_no))
    )


def count_picks_by_date(baseline: DataFrame) -> DataFrame:
    """Aggregate each station's baseline by date, returning the number of picks as `places`."""
    return baseline.groupBy(*STATION_AS_OF_KEYS, "report_date").agg(
        F.sum("places").alias("places")
    )


def _best_rule(settings: Settings) -> Column:
    tier = F.col("tier")
    is_similar = F.col("qx_deviation") <= settings.max_irradiation_deviation
    return (
        F.when((tier == LIGHT) & is_similar, SIMILAR)
        .when(tier == LIGHT, LATEST)
        .when((tier == HEAVY) & F.col("passes_gate"), BEST_FIT)
        .otherwise(NEAREST)
    )


def _sort_keys() -> dict[str, Column]:
    rule = F.col("pick_rule")
    irradiation_deviation = F.col("qx_deviation")
    is_fallback = rule.isin(LATEST, NEAREST)
    residual = F.round("power_deviation", _RESIDUAL_DECIMALS)
    epoch_day = F.unix_date("report_date")
    return {
        "is_fallback": is_fallback,
        "distance": F.when(rule == BEST_FIT, residual).when(
            rule != LATEST, irradiation_deviation
        ),
        # If today's irradiation is unknown, rank days with zero irradiation last.
        "is_dark": (rule == NEAREST)
        & irradiation_deviation.isNull()
        & (F.col("resource_value") == 0),
        # Break ties by earliest date for a primary rule and by latest date for a fallback.
        "date_order": F.when(is_fallback, -epoch_day).otherwise(epoch_day),
    }
