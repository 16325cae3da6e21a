"""Predict uncurtailed hours from irradiation alone, for use when benchmarks are unreliable."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.analytics.inverter_yield import is_uncurtailed
from gridshade.functions.values import all_not_null, zero_if_null
from gridshade.operators.rows import exact_median, join_by_station
from gridshade.operators.runs import materialize_from_runs, pack_runs, unpacked
from gridshade.schemas import HISTORY_INVERTER_KEYS
from gridshade.scratch import materialize

# Hours per kWh/m^2 of a typical plant; the default for a fleet with no training data.
TYPICAL_PERFORMANCE = 0.8

# Weight of the station-level prior, as an equivalent number of days of inverter data.
_PRIOR_DAYS = 1


@dataclass(frozen=True)
class FleetYieldModel:
    """Model hours as irradiation times a performance ratio, fitted per inverter, station and fleet.

    Each level is a median, so it is robust to spikes, outages and unlogged curtailment. An inverter
    with little data is shrunk toward its station's ratio; one with none falls back to the station's
    ratio, then to the fleet's.
    """

    inverters: DataFrame
    stations: DataFrame
    fleet_performance: float

    @classmethod
    def fit(cls, yields: DataFrame) -> "FleetYieldModel":
        """Fit the model on the uncurtailed days in `yields` with non-null irradiation."""
        uncurtailed_days = yields.where(is_uncurtailed() & all_not_null("irradiation"))
        inverters = materialize_from_runs(
            _median_performance_by_inverter(uncurtailed_days), "performances"
        )
        performance_col = "own_performance"
        stations = exact_median(
            inverters, ["station_code"], performance_col, "station_performance"
        )
        approx_median = F.percentile_approx(performance_col, 0.5)
        fleet_performance = inverters.agg(
            F.coalesce(approx_median, F.lit(TYPICAL_PERFORMANCE))
        ).first()[0]
        return cls(
            inverters, materialize(stations, "station-performances"), fleet_performance
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_hours` to inverter-day rows that have an `irradiation`."""
        prior = F.coalesce("station_performance", F.lit(self.fleet_performance))
        weighted_performance = zero_if_null(
            F.col("own_performance") * F.col("own_days")
        )
        performance = (weighted_performance + prior * _PRIOR_DAYS) / (
            zero_if_null("own_days") + _PRIOR_DAYS
        )
        with_inverter_stats = pack_runs(df, HISTORY_INVERTER_KEYS).join(
            self.inverters, HISTORY_INVERTER_KEYS, "left"
        )
        with_prior = join_by_station(
            with_inverter_stats, self.stations, ["station_code"], "left"
        )
        return unpacked(with_prior, df.drop(*HISTORY_INVERTER_KEYS).columns).select(
            *df.columns, (F.col("irradiation") * performance).alias("predicted_hours")
        )


def _median_performance_by_inverter(days: DataFrame) -> DataFrame:
    """Return each inverter's exact median performance ratio and day count.

    Avoids Spark's built-in median, which would sort all the daily rows.
    """
    daily_ratios = days.select(
        *HISTORY_INVERTER_KEYS, (F.col("own_hours") / F.col("irradiation")).alias("run")
    )
    ratios = F.flatten(F.collect_list("run"))
    num_ratios = F.array_size("ascending")
    lower, upper = (
        F.get("ascending", F.shiftright(end, 1)) for end in (num_ratios - 1, num_ratios)
    )
    return (
        pack_runs(daily_ratios, HISTORY_INVERTER_KEYS)
        .repartition(*HISTORY_INVERTER_KEYS)
        .groupBy(HISTORY_INVERTER_KEYS)
        .agg(
            F.sort_array(F.array_compact(ratios)).alias("ascending"),
            F.sum(F.array_size("run")).alias("own_days"),
        )
        .select(
            *HISTORY_INVERTER_KEYS,
            (lower / 2 + upper / 2).alias("own_performance"),
            "own_days"
        )
    )
