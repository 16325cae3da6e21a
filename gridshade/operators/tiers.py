"""Classify stations by curtailment frequency, which determines how their loss is estimated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.clock import RunClock
from gridshade.functions.values import column, finite_or_null, zero_if_null
from gridshade.operators.rows import join_by_station
from gridshade.operators.scope import is_approved, is_curtailed, log_window
from gridshade.schemas import STATION_AS_OF_KEYS
from gridshade.settings import DEFAULT_SETTINGS, Settings

LIGHT = "light"
MEDIUM = "medium"
HEAVY = "heavy"


def tier_of(
    curtailed_days: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Return the tier for a count of curtailed days, or null if there are none."""
    day_count = column(curtailed_days)
    return (
        F.when(day_count > settings.medium_max_days, HEAVY)
        .when(day_count > settings.light_max_days, MEDIUM)
        .when(day_count > 0, LIGHT)
    )


def log_by_estimated_day(log: DataFrame, clock: RunClock) -> DataFrame:
    """Explode each log row to one row per estimated day (`as_of`) whose lookback window contains it."""
    age_days = F.datediff(F.lit(clock.today), "report_date")
    day_offsets = F.sequence(
        F.greatest(age_days - clock.lookback_days, F.lit(0)),
        F.least(age_days, F.lit(clock.days - 1)),
    )
    return (
        log_window(log, clock)
        .withColumn("as_of", F.explode(day_offsets))
        .withColumn("as_of", F.date_sub(F.lit(clock.today), "as_of"))
    )


def curtailment_tiers(
    log: DataFrame, clock: RunClock, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign a tier per estimated day to each station with a curtailed row in the approved `log`.

    Rows are counted rather than distinct dates, so duplicate reports add to the count. The capacity
    method applies when the count exactly equals the lookback length.
    """
    counts = (
        log_by_estimated_day(log.where(is_curtailed()), clock)
        .groupBy(STATION_AS_OF_KEYS)
        .agg(F.count("*").alias("curtailed_days"))
    )
    return _with_tier(counts, clock, settings)


def summarize_log(
    log: DataFrame, clock: RunClock, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the operating log for an estimate in a single scan, including unapproved rows.

    Each station that reported curtailment gets one row with a null `report_date`, plus one per
    distinct approved, uncurtailed day and irradiation value, with the row count in `copies`.
    All rows include the `curtailment_tiers` columns; the tier is null if no report is approved.
    """
    is_uncurtailed = ~is_curtailed()
    aggregated = (
        log_by_estimated_day(log.where(is_curtailed() | is_approved()), clock)
        .groupBy(
            *STATION_AS_OF_KEYS,
            F.when(is_uncurtailed, F.col("report_date")).alias("report_date"),
            F.when(
                is_uncurtailed, zero_if_null(finite_or_null("resource_value"))
            ).alias("resource_value"),
        )
        .agg(F.count_if(is_approved()).alias("copies"))
    )
    # A filter here would be pushed down to the scan; an aggregate lets both sides of the join reuse
    # the first shuffle.
    report_count = F.max(F.when(F.col("report_date").isNull(), F.col("copies")))
    counts = (
        aggregated.groupBy(STATION_AS_OF_KEYS)
        .agg(report_count.alias("curtailed_days"))
        .where("curtailed_days >= 0")
    )
    return join_by_station(
        aggregated, _with_tier(counts, clock, settings), STATION_AS_OF_KEYS
    )


def _with_tier(counts: DataFrame, clock: RunClock, settings: Settings) -> DataFrame:
    return counts.withColumns(
        {
            "tier": tier_of("curtailed_days", settings),
            "capacity_method": F.col("curtailed_days") == clock.lookback_days,
        }
    )
