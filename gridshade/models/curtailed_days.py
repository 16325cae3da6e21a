"""Detect curtailed days from inverter output, to flag unlogged or unapproved curtailment."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshade.analytics.inverter_yield import is_comparable, is_uncurtailed
from gridshade.functions.values import all_not_null, zero_if_null
from gridshade.models.fleet_yield import TYPICAL_PERFORMANCE
from gridshade.models.logistic import fit_probability
from gridshade.schemas import STATION_DATE_KEYS
from gridshade.scratch import materialize

# Ratio of non-benchmark inverter hours to each reference column on a typical uncurtailed day.
_REFERENCE_FACTORS = {"benchmark_hours": 1.0, "irradiation": TYPICAL_PERFORMANCE}

# Cap on normalized output, to clip spikes. Higher values add no information about curtailment.
_FULL_OUTPUT = 1.2

# Weight of the prior (the typical ratio), as an equivalent number of a station's uncurtailed days.
_PRIOR_DAYS = 5

_REGULARIZATION = 1e-3


def score_days(yields: DataFrame, scoring_start: date) -> DataFrame:
    """Train on logged days before `scoring_start`, and score the days from then on from 0 to 1.

    A logistic regression uses non-benchmark inverter output relative to the benchmarks and to
    irradiation, both directly and normalized by the station's earlier uncurtailed days. Labels
    from `scoring_start` on are passed through as `curtailed` and do not affect the scores.
    """
    is_training = F.col("report_date") < scoring_start
    days = materialize(_build_station_day_features(yields, is_training), "station-days")
    training = days.where(is_training & all_not_null("curtailed"))
    shortfall = F.greatest(1 - F.col("features")[0], F.lit(0.0))
    score = fit_probability(training, "curtailed", _REGULARIZATION, otherwise=shortfall)
    return days.where(~is_training).select(
        *STATION_DATE_KEYS, "curtailed", score.alias("score")
    )


def _build_station_day_features(yields: DataFrame, is_training: Column) -> DataFrame:
    def average_output_ratio(reference_col: str) -> Column:
        ratio = (
            F.try_divide("own_hours", reference_col) / _REFERENCE_FACTORS[reference_col]
        )
        return F.avg(F.when(ratio > _FULL_OUTPUT, _FULL_OUTPUT).otherwise(ratio))

    days = (
        yields.where(is_comparable())
        .groupBy(*STATION_DATE_KEYS, "curtailed")
        .agg(
            *(
                average_output_ratio(name).alias(f"by_{name}")
                for name in _REFERENCE_FACTORS
            )
        )
    )
    station_window = Window.partitionBy("station_code")
    features = []
    for name in _REFERENCE_FACTORS:
        ratio = F.coalesce(f"by_{name}", "by_benchmark_hours", F.lit(1.0))
        uncurtailed_ratio = F.when(is_training & is_uncurtailed(), ratio)
        baseline = (
            zero_if_null(F.sum(uncurtailed_ratio).over(station_window)) + _PRIOR_DAYS
        ) / (F.count(uncurtailed_ratio).over(station_window) + _PRIOR_DAYS)
        features += [ratio, ratio / baseline]
    return days.select(
        *STATION_DATE_KEYS, "curtailed", F.array(features).alias("features")
    )
