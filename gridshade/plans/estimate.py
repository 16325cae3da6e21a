"""The loss estimation pipeline, with each intermediate result exposed for inspection."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.clock import RunClock
from gridshade.concurrency import run_concurrently
from gridshade.functions.values import all_not_null
from gridshade.operators import (
    baseline,
    candidates,
    history,
    hours,
    loss,
    scope,
    tiers,
    versions,
    yield_model,
)
from gridshade.plans.extract import Extract
from gridshade.schemas import STATION_AS_OF_KEYS, STATION_DATE_KEYS
from gridshade.scratch import materialize
from gridshade.settings import DEFAULT_SETTINGS, Settings
from gridshade.sources.tables import Sources


class EstimateInputs(Protocol):
    """Input datasets for an estimate, read from the source tables or a staging area."""

    log: DataFrame
    registry: DataFrame
    readings: DataFrame
    irradiation: DataFrame
    history: DataFrame
    station_energy: DataFrame


class _UnscopedInputs(Extract):
    """Inputs whose log and registry are not filtered by station or approval status."""

    @cached_property
    def log(self) -> DataFrame:
        return self.sources["station_day"]

    @cached_property
    def registry(self) -> DataFrame:
        return scope.registered_inverters(self.sources["device"], self.settings)


class Estimate:
    """Pipeline that computes losses from extracted inputs for each day in the clock's range.

    Each step is built on first access and reads only the inputs it needs. Steps are lazy, except
    for five small, shared ones that are materialized in the run's scratch directory so the log and
    weather data are scanned once. The history is scanned once for the baseline readings, and a
    second time only if the inputs do not provide pre-aggregated station totals.
    """

    def __init__(
        self,
        inputs: EstimateInputs,
        clock: RunClock,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.inputs = inputs
        self.clock = clock
        self.settings = settings

    @staticmethod
    def of(
        sources: Sources, clock: RunClock, settings: Settings = DEFAULT_SETTINGS
    ) -> "Estimate":
        """Create an estimate that reads the source tables directly, without staging."""
        return _DirectEstimate(
            _UnscopedInputs(sources, clock, settings), clock, settings
        )

    @cached_property
    def folded_log(self) -> DataFrame:
        """Log summary of curtailed stations, their tiers and uncurtailed days. Materialized."""
        return materialize(
            tiers.summarize_log(self.inputs.log, self.clock, self.settings),
            "folded-log",
        )

    @cached_property
    def tiers(self) -> DataFrame:
        """Curtailed day count and curtailment tier per station."""
        station_tiers = self.folded_log.where(
            F.col("report_date").isNull() & all_not_null("tier")
        )
        return station_tiers.select(
            *STATION_AS_OF_KEYS, "curtailed_days", "tier", "capacity_method"
        )

    @cached_property
    def registry(self) -> DataFrame:
        """Registered inverters of the curtailed stations."""
        return self.inputs.registry

    @cached_property
    def history(self) -> DataFrame:
        """Readings in the lookback window that show production."""
        return history.filter_producing_readings(
            history.filter_to_window(self.inputs.history, self.clock)
        )

    @cached_property
    def station_energy(self) -> DataFrame:
        """Daily energy per station in the lookback window."""
        return history.filter_to_window(self.inputs.station_energy, self.clock)

    @cached_property
    def uncurtailed_days(self) -> DataFrame:
        """Log rows that report no curtailment."""
        return candidates.uncurtailed_days(self.inputs.log, self.clock)

    @cached_property
    def sensor_figures(self) -> DataFrame:
        """Irradiation reported by each station's sensors on the estimated day. Materialized."""
        sensor_stats = candidates.sensor_figures(self.inputs.irradiation, self.settings)
        return materialize(sensor_stats, "sensor-figures")

    @cached_property
    def candidates(self) -> DataFrame:
        """Uncurtailed days with their energy and their deviation from today's irradiation."""
        return candidates.candidate_days(
            self.uncurtailed_days, self.station_energy, self.sensor_figures
        )

    @cached_property
    def tiered_days(self) -> DataFrame:
        """Deduplicated uncurtailed log rows of stations with a `tier`, with counts in `copies`."""
        days = self.folded_log.where(all_not_null("report_date", "tier"))
        return days.drop("curtailed_days", "capacity_method")

    @cached_property
    def heavy_days(self) -> DataFrame:
        """`tiered_days` for the heavy tier, the only tier whose baseline depends on energy."""
        return self.tiered_days.where(F.col("tier") == tiers.HEAVY)

    @cached_property
    def heavy_energy(self) -> DataFrame:
        """Station energy for `heavy_days`. If it is broadcast, only matching rows are summed."""
        return self.station_energy.join(self.heavy_days, STATION_DATE_KEYS, "left_semi")

    @cached_property
    def yield_lines(self) -> DataFrame:
        """Regression of energy on irradiation per heavily curtailed station with candidates."""
        return yield_model.fit_yield_lines(
            self.heavy_days, self.heavy_energy, self.sensor_figures
        )

    @cached_property
    def scored_candidates(self) -> DataFrame:
        """Heavy-tier candidates with regression scores, and duplicates counted in `copies`."""
        heavy_candidates = candidates.candidate_days(
            self.heavy_days, self.heavy_energy, self.sensor_figures
        )
        return yield_model.score_candidates(
            heavy_candidates, self.yield_lines, self.settings
        )

    @cached_property
    def scored_contenders(self) -> DataFrame:
        """Scored candidates, pruned to those that could be selected as a baseline day."""
        days = candidates.with_energy(self.heavy_days, self.heavy_energy)
        pruned_candidates = self._against_near_sensors(days)
        return yield_model.score_candidates(
            pruned_candidates, self.yield_lines, self.settings
        )

    @cached_property
    def light_baseline(self) -> DataFrame:
        """Baseline days of lightly curtailed stations only. Does not read the history."""
        self._read_log_and_weather()
        return baseline.select_baseline_days(
            self._by_weather(tiers.LIGHT), self.settings
        )

    @cached_property
    def baseline(self) -> DataFrame:
        """Candidates selected as baseline days, with their selection rule."""
        self._read_log_and_weather(lambda: self.station_energy)
        weather_candidates = self._by_weather(tiers.LIGHT, tiers.MEDIUM)
        all_candidates = self.scored_contenders.unionByName(
            weather_candidates, allowMissingColumns=True
        )
        return baseline.select_baseline_days(all_candidates, self.settings)

    @cached_property
    def baseline_dates(self) -> DataFrame:
        """Distinct baseline dates per station. Materialized."""
        return materialize(baseline.count_picks_by_date(self.baseline), "baseline")

    @cached_property
    def roles(self) -> DataFrame:
        """The registry aggregated to one row per inverter. Materialized."""
        return materialize(hours.inverter_roles(self.registry), "roles")

    @cached_property
    def baseline_readings(self) -> DataFrame:
        """Readings of registered inverters on the baseline days. Materialized."""
        self._read_log_and_weather(lambda: self.station_energy)
        inputs = run_concurrently(
            self._spark,
            lambda: self.history,
            lambda: self.baseline_dates,
            lambda: self.roles,
        )
        return materialize(hours.baseline_readings(*inputs), "readings")

    @cached_property
    def ordinary_hours(self) -> DataFrame:
        """Equivalent hours of ordinary inverters on the baseline days, with benchmark hours."""
        return hours.ordinary_hours_history(self.baseline_readings)

    @cached_property
    def ratios(self) -> DataFrame:
        """Each ordinary inverter's baseline output relative to the benchmark inverters."""
        return hours.hours_ratios(self.ordinary_hours)

    @cached_property
    def output(self) -> DataFrame:
        """Output per inverter on the estimated day."""
        return hours.inverter_output(self.inputs.readings, self.roles)

    @cached_property
    def benchmarks_today(self) -> DataFrame:
        """Equivalent hours of benchmark inverters on the estimated day."""
        return hours.benchmark_hours_today(self.output)

    @cached_property
    def expected_generation(self) -> DataFrame:
        """Expected generation per ordinary inverter, assuming no curtailment."""
        return hours.expected_generation(
            self.ratios, self.benchmarks_today, self.registry
        )

    @cached_property
    def inverter_terms(self) -> DataFrame:
        """Benchmark method terms for each inverter that reports on the estimated day."""
        # Evaluate the ratios first, since they materialize their independent steps concurrently.
        return loss.inverter_terms(ratios=self.ratios, output=self.output)

    @cached_property
    def benchmark_loss(self) -> DataFrame:
        """Net loss per station by the benchmark method, including gains."""
        return loss.benchmark_loss(self.inverter_terms)

    @cached_property
    def capacity_loss(self) -> DataFrame:
        """Net loss per always-curtailed station by the capacity method, including gains."""
        # On its own, this step needs only the log counts, which are cheaper than `folded_log`.
        approved_log = self.inputs.log.where(scope.is_approved())
        station_tiers = tiers.curtailment_tiers(approved_log, self.clock, self.settings)
        always_curtailed = station_tiers.where("capacity_method")
        stations = always_curtailed.select("station_code")
        roles = hours.inverter_roles(
            scope.filter_to_stations(self.inputs.registry, stations)
        )
        output = hours.inverter_output(
            scope.filter_to_stations(self.inputs.readings, stations), roles
        )
        return loss.capacity_loss(output, always_curtailed, self.settings)

    @cached_property
    def losses(self) -> DataFrame:
        """Final result: positive energy losses per station, method and estimated day."""
        return loss.positive_losses(self.inverter_terms, self.tiers, self.settings)

    def _by_weather(self, *tier_names: str) -> DataFrame:
        """Return the deduplicated candidates for tiers ranked only by irradiation."""
        days = self.tiered_days.where(F.col("tier").isin(*tier_names))
        return yield_model.with_default_scores(self._against_near_sensors(days))

    def _against_near_sensors(self, days: DataFrame) -> DataFrame:
        sensor_stats = self.sensor_figures
        excess_sensor_stations = self._crowded_stations
        if excess_sensor_stations is None:
            return candidates.join_sensors(days, sensor_stats)
        return candidates.join_nearest_sensors(
            days, sensor_stats, excess_sensor_stations, self.settings
        )

    @cached_property
    def _crowded_stations(self) -> DataFrame | None:
        stations = candidates.stations_with_excess_sensors(
            self.sensor_figures, self.settings
        )
        return None if stations.isEmpty() else materialize(stations, "crowded-stations")

    def _read_log_and_weather(self, *extra_steps: Callable[[], DataFrame]) -> None:
        steps = (lambda: self.folded_log, lambda: self._crowded_stations, *extra_steps)
        run_concurrently(self._spark, *steps)

    @cached_property
    def _spark(self) -> SparkSession:
        return self.inputs.log.sparkSession


class _DirectEstimate(Estimate):
    """Estimate without an extract, which finds the curtailed stations in its single log scan."""

    @cached_property
    def registry(self) -> DataFrame:
        stations = self.folded_log.where(F.col("report_date").isNull()).select(
            "station_code"
        )
        return scope.filter_to_stations(self.inputs.registry, stations)


def latest_versions(sources: Sources, clock: RunClock) -> Sources:
    """Deduplicate the sources, keeping the latest version of each key.

    An estimate reads the log and history more than once, so they are filtered to the clock's
    window and materialized. Station and device names are unused and set to null.
    """
    in_window = F.col("report_date").between(clock.window_start, clock.today)
    null_names = dict.fromkeys(
        ["station_name", "device_name"], F.lit(None).cast("string")
    )

    def materialize_latest(table_name: str, spec: versions.VersionSpec) -> DataFrame:
        return materialize(
            spec.current(sources[table_name].where(in_window)), table_name
        )

    latest_log, latest_history = run_concurrently(
        sources["station_day"].sparkSession,
        lambda: materialize_latest("station_day", versions.LOG_VERSIONS),
        lambda: materialize_latest("inverter_day", versions.HISTORY_VERSIONS),
    )
    return sources.transformed(
        station_day=lambda _: latest_log.withColumns(null_names),
        device=versions.REGISTRY_VERSIONS.current,
        inverter_day=lambda _: latest_history,
        inverter_today=lambda df: versions.LIVE_VERSIONS.current(df).withColumns(
            null_names
        ),
    )


def sources_as_of(sources: Sources, cutoff: datetime) -> Sources:
    """Exclude source rows loaded after `cutoff`. The registry has no history and is unchanged."""

    def filter_by_load_time(df: DataFrame) -> DataFrame:
        return df.where(F.col("loaded_at") <= cutoff)

    return sources.transformed(
        station_day=filter_by_load_time,
        inverter_day=filter_by_load_time,
        inverter_today=filter_by_load_time,
        irradiance_points=filter_by_load_time,
    )
