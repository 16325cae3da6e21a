"""Score each inverter's health from 0 to 100, to prioritize maintenance across the fleet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.analytics.inverter_timeline import find_outage_periods
from gridshade.analytics.inverter_yield import (
    is_uncurtailed,
    summarize_station_log,
    get_inverter_roles,
)
from gridshade.operators.rows import exact_median, join_by_station_day
from gridshade.operators.versions import (
    HISTORY_VERSIONS,
    VersionSpec,
    with_normalized_codes,
)
from gridshade.schemas import HISTORY_INVERTER_KEYS, STATION_DATE_KEYS
from gridshade.scratch import materialize
from gridshade.settings import DEFAULT_SETTINGS, Settings

# Per metric: (weight, value that scores zero, value that scores the maximum).
MEASURES = {
    "availability": (0.35, 0.7, 1.0),
    "peer_performance": (0.30, 0.7, 0.98),
    "monthly_trend": (0.15, -0.1, -0.01),
    "volatility": (0.10, 0.2, 0.03),
    "sound_readings": (0.10, 0.9, 1.0),
}
# Minimum score for each grade, best first; lower scores are graded "poor".
GRADES = {"healthy": 90, "watch": 70}

# Daily equivalent hours above this limit indicate a metering fault.
MAX_DAILY_HOURS = 12

_MIN_DAYS_FOR_TREND = 10
_DAYS_PER_MONTH = 30

# An unregistered device code with fewer days of readings than this may not be a real inverter.
MIN_DAYS_UNREGISTERED = 5

_VERSIONS_WITH_SPELLING = VersionSpec(
    HISTORY_VERSIONS.keys, (*HISTORY_VERSIONS.precedence, "spelling")
)


def health_scores(
    inverter_day: DataFrame,
    device: DataFrame,
    station_day: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score and grade every inverter that is registered or has readings.

    - `availability`: the fraction of its station's active days that it ran, since first producing;
    - `peer_performance`: the median ratio of its hours to the station's daily median;
    - `monthly_trend` and `volatility`: that ratio's slope per 30 days and standard deviation;
    - `sound_readings`: the fraction of its readings that are complete and physically possible.

    Peer metrics use only uncurtailed days, so curtailment isn't mistaken for a fault. Metrics
    without enough data are null and excluded from the score. An inverter that never produced
    scores 0 and is graded "silent"; one that has stopped while its station is still producing is
    graded "down", regardless of its score.

    Device codes are matched ignoring case and surrounding spaces, and output as registered.
    An unregistered code with too few readings gets a null score and is graded "unproven".
    `inverter_day` may contain all versions of a reading or only the current ones.
    """
    current = _VERSIONS_WITH_SPELLING.current(
        _normalize_device_codes(inverter_day), together=HISTORY_INVERTER_KEYS
    )
    history = materialize(current.drop("loaded_at"), "history")
    hours = F.try_divide("inverter_actual_power", "device_capacity")
    is_valid = (F.col("device_capacity") > 0) & hours.between(0, MAX_DAILY_HOURS)

    registered = (
        _normalize_device_codes(get_inverter_roles(device, settings))
        .groupBy(HISTORY_INVERTER_KEYS)
        .agg(F.min("spelling").alias("registered_as"))
    )
    # min() on strings forces a sort-based aggregate, so pre-aggregate to one row per raw code.
    counts_by_raw_code = history.groupBy(*HISTORY_INVERTER_KEYS, "spelling").agg(
        F.count("*").alias("days"),
        F.count_if(F.col("inverter_actual_power") > 0).alias("producing"),
        F.count_if(is_valid).alias("sound"),
    )
    reading_stats = counts_by_raw_code.groupBy(HISTORY_INVERTER_KEYS).agg(
        F.min("spelling").alias("spelling"),
        F.sum("days").alias("reading_days"),
        F.sum("producing").alias("producing_days"),
        (F.sum("sound") / F.sum("days")).alias("sound_readings"),
    )
    outages = (
        find_outage_periods(history)
        .groupBy(HISTORY_INVERTER_KEYS)
        .agg(
            F.sum("outage_days").alias("outage_days"),
            F.bool_or("ongoing").alias("is_down"),
        )
    )
    peer_metrics = _compare_with_peers(
        history.where(is_valid & (hours > 0)).withColumn("own_hours", hours),
        station_day,
    )
    producing_days = F.col("producing_days")
    is_registered = F.col("registered_as").isNotNull()
    is_scorable = is_registered | (F.col("reading_days") >= MIN_DAYS_UNREGISTERED)
    score = F.when(producing_days > 0, _score()).otherwise(0.0)
    return (
        registered.join(
            reading_stats.join(outages, HISTORY_INVERTER_KEYS, "left").join(
                peer_metrics, HISTORY_INVERTER_KEYS, "left"
            ),
            HISTORY_INVERTER_KEYS,
            "full",
        )
        .fillna(0, ["producing_days", "outage_days"])
        .withColumn(
            "availability",
            F.try_divide(producing_days, producing_days + F.col("outage_days")),
        )
        .withColumn("health_score", F.when(is_scorable, score))
        .select(
            "station_code",
            F.coalesce("registered_as", "spelling").alias("device_code"),
            "producing_days",
            "outage_days",
            *MEASURES,
            "health_score",
            F.when(is_scorable, _grade()).otherwise("unproven").alias("grade"),
        )
    )


def _normalize_device_codes(df: DataFrame) -> DataFrame:
    return with_normalized_codes(df.withColumn("spelling", F.col("device_code")))


def _compare_with_peers(producing_days: DataFrame, station_day: DataFrame) -> DataFrame:
    station_medians = exact_median(
        producing_days,
        STATION_DATE_KEYS,
        "own_hours",
        "station_hours",
        many_groups=True,
    )
    uncurtailed_days = (
        summarize_station_log(station_day)
        .where(is_uncurtailed())
        .select(STATION_DATE_KEYS)
    )
    ratio = F.try_divide("own_hours", "station_hours")
    trend = F.regr_slope(ratio, F.unix_date("report_date")) * _DAYS_PER_MONTH
    return (
        join_by_station_day(
            producing_days, station_medians.join(uncurtailed_days, STATION_DATE_KEYS)
        )
        .groupBy(HISTORY_INVERTER_KEYS)
        .agg(
            F.median(ratio).alias("peer_performance"),
            F.when(F.count(ratio) >= _MIN_DAYS_FOR_TREND, trend).alias("monthly_trend"),
            F.stddev(ratio).alias("volatility"),
        )
    )


def _score() -> Column:
    weighted_sum = F.lit(0.0)
    total_weight = F.lit(0.0)
    for name, (weight, worst, best) in MEASURES.items():
        scaled = F.greatest(
            F.lit(0.0), F.least(F.lit(1.0), (F.col(name) - worst) / (best - worst))
        )
        effective_weight = F.when(F.col(name).isNotNull(), weight).otherwise(0.0)
        weighted_sum = weighted_sum + effective_weight * scaled
        total_weight = total_weight + effective_weight
    return 100 * F.try_divide(weighted_sum, total_weight)


def _grade() -> Column:
    grade = F.when(F.col("producing_days") == 0, "silent").when(
        F.col("is_down"), "down"
    )
    for name, min_score in GRADES.items():
        grade = grade.when(F.col("health_score") >= min_score, name)
    return grade.otherwise("poor")
