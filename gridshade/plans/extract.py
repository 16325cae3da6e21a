"""Extract the estimate's input datasets from the sources into a staging area."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade import schemas
from gridshade.clock import RunClock
from gridshade.concurrency import run_concurrently
from gridshade.operators import history, scope, weather
from gridshade.scratch import materialize_with_count
from gridshade.settings import DEFAULT_SETTINGS, Settings
from gridshade.sources.csv_snapshot import read_snapshot, write_snapshot
from gridshade.sources.history_cache import CacheChanges, HistoryCache
from gridshade.sources.storage import Storage
from gridshade.sources.tables import Sources

logger = logging.getLogger(__name__)

SNAPSHOTS = {
    "log": schemas.STATION_LOG,
    "registry": schemas.DEVICE,
    "today": schemas.READINGS,
    "irradiation": schemas.IRRADIATION,
}


class Extract:
    """The five input datasets of an estimate, as lazy DataFrames over the sources.

    Pass `stations` to reuse curtailed stations already materialized for the same clock.
    """

    def __init__(
        self,
        sources: Sources,
        clock: RunClock,
        settings: Settings = DEFAULT_SETTINGS,
        stations: DataFrame | None = None,
    ) -> None:
        self.sources = sources
        self.clock = clock
        self.settings = settings
        if stations is not None:
            self.stations = stations

    @cached_property
    def stations(self) -> DataFrame:
        """Stations that reported curtailment in the lookback window."""
        return self.sources.curtailed_stations(self.clock)

    @cached_property
    def log(self) -> DataFrame:
        """Approved log rows of the curtailed stations in the lookback window."""
        station_log = self.sources.of_curtailed_stations(
            "station_day", self.clock, self.stations
        )
        return scope.approved_log(station_log, self.clock)

    @cached_property
    def registry(self) -> DataFrame:
        """Registered inverters of the curtailed stations."""
        devices = self.sources.of_curtailed_stations(
            "device", self.clock, self.stations
        )
        return scope.registered_inverters(devices, self.settings)

    @cached_property
    def readings(self) -> DataFrame:
        """Fleet-wide live readings on the estimated days."""
        return scope.live_readings(self.sources["inverter_today"], self.clock)

    @cached_property
    def irradiation(self) -> DataFrame:
        """Irradiation per sensor on the estimated days."""
        return weather.daily_irradiation(self.sources["irradiance_points"], self.clock)

    @property
    def history(self) -> DataFrame:
        """Raw inverter history, which the estimate filters to its lookback window."""
        return self.sources["inverter_day"]

    @property
    def station_energy(self) -> DataFrame:
        """Daily energy per station, aggregated from the history."""
        return history.station_energy(history.filter_producing_readings(self.history))


class StagingArea:
    """Storage for the five input datasets: four CSV snapshots under `folder` and a history cache.

    The cache is also stored under `folder` unless `cache` is provided, for example to reuse daily
    CSV files from earlier runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cache: HistoryCache | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.cache = cache or HistoryCache(spark, f"{self.folder}/history")
        self._storage = Storage(spark, folder)
        self._days_marker = f"{self.folder}/_extracted_days.json"

    def mark_extracted(self, days: list[date]) -> None:
        """Record which estimated days are fully staged. Pass an empty list while updating."""
        self._storage.write_json(self._days_marker, [str(day) for day in days])

    def require_extract_for(self, clock: RunClock) -> None:
        """Raise `LookupError` unless a completed extract covers the clock's estimated days.

        Another day's extract would yield no losses, and publishing that would clear the day's data.
        """
        extracted = self._storage.read_json(self._days_marker) or []
        missing = [
            str(day) for day in clock.estimated_days if str(day) not in extracted
        ]
        if missing:
            raise LookupError(
                f"{self.folder} holds no finished extract for {', '.join(missing)}"
            )

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite the named snapshot."""
        write_snapshot(df.select(SNAPSHOTS[name].names), f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the named snapshot with its declared schema."""
        return read_snapshot(self.spark, f"{self.folder}/{name}", SNAPSHOTS[name])

    @property
    def log(self) -> DataFrame:
        """The staged operating log."""
        return self.read("log")

    @property
    def registry(self) -> DataFrame:
        """The staged inverter registry."""
        return self.read("registry")

    @property
    def readings(self) -> DataFrame:
        """The staged live readings."""
        return self.read("today")

    @property
    def irradiation(self) -> DataFrame:
        """The staged irradiation."""
        return self.read("irradiation")

    @property
    def history(self) -> DataFrame:
        """The cached inverter history."""
        return self.cache.read().drop("cache_date")

    @property
    def station_energy(self) -> DataFrame:
        """Daily energy per station, pre-aggregated when each day was cached."""
        return self.cache.station_energy()

    def summary(self) -> DataFrame:
        """Read back each staged dataset and count its rows and distinct stations."""
        datasets = {name: self.read(name) for name in SNAPSHOTS} | {
            "history": self.history
        }
        counts = (
            df.select(
                F.lit(name).alias("dataset"),
                F.count("*").alias("row_count"),
                F.count_distinct("station_code").alias("station_count"),
            )
            for name, df in datasets.items()
        )
        return reduce(DataFrame.unionByName, counts)


@dataclass(frozen=True)
class ExtractReport:
    """Summary of an extract run."""

    window_start: date
    today: date
    curtailed_stations: int
    history: CacheChanges


def extract_and_stage(
    clock: RunClock,
    sources: Sources,
    staging: StagingArea,
    settings: Settings = DEFAULT_SETTINGS,
) -> ExtractReport:
    """Overwrite the four snapshots and sync the history cache.

    Every step is idempotent, so an interrupted job can safely be rerun.
    """

    def stage_curtailed_stations() -> int:
        stations, count = materialize_with_count(
            sources.curtailed_stations(clock), "stations"
        )
        scoped_extract = Extract(sources, clock, settings, stations)
        run_concurrently(
            staging.spark,
            partial(staging.write, "log", scoped_extract.log),
            partial(staging.write, "registry", scoped_extract.registry),
        )
        return count

    fleet_extract = Extract(sources, clock, settings)
    staging.mark_extracted([])
    cache_changes, station_count, *_ = run_concurrently(
        staging.spark,
        partial(
            staging.cache.sync, sources.history_of_days, clock, sources.fetches_at_once
        ),
        stage_curtailed_stations,
        lambda: staging.write("today", fleet_extract.readings),
        lambda: staging.write("irradiation", fleet_extract.irradiation),
    )
    staging.mark_extracted(clock.estimated_days)
    logger.info(
        "%s to %s: %d curtailed stations",
        clock.window_start,
        clock.today,
        station_count,
    )
    return ExtractReport(clock.window_start, clock.today, station_count, cache_changes)


def extract_totals(
    stations: DataFrame, log: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute control totals per station for reconciling two extracts of the same data."""
    log_totals = log.groupBy("station_code").agg(
        F.count("*").alias("log_rows"), F.sum("limit_power").alias("reported_loss")
    )
    registry_totals = registry.groupBy("station_code").agg(
        F.count("*").alias("inverter_rows"),
        F.sum("device_capacity").alias("registered_capacity"),
    )
    return (
        stations.join(log_totals, "station_code", "left")
        .join(registry_totals, "station_code", "left")
        .select(
            "station_code",
            "log_rows",
            "inverter_rows",
            "reported_loss",
            "registered_capacity",
        )
        .fillna(0)
    )
