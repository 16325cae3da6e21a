"""Estimate how much energy solar plants lose to grid curtailment."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridshade import scratch
from gridshade.clock import RunClock
from gridshade.config import RESULT_TABLE, Config
from gridshade.plans.daily_run import ResultTable, publish, run_daily
from gridshade.plans.estimate import Estimate
from gridshade.plans.extract import StagingArea, extract_and_stage
from gridshade.queries.catalog import all_queries
from gridshade.schemas import PUBLISHED_LOSS
from gridshade.session import build_session
from gridshade.settings import Settings
from gridshade.sources.history_cache import HistoryCache
from gridshade.sources.snapshots import SnapshotTable, open_daily_table
from gridshade.sources.tables import Sources
from gridshade.streaming.benchmark_performance import BenchmarkPerformanceStream
from gridshade.streaming.daily_files import DailyFileStream
from gridshade.streaming.feeds import Feed, run_available_now, run_at_interval
from gridshade.streaming.irradiation import IrradiationStream
from gridshade.streaming.live_loss import LiveLossStream
from gridshade.streaming.sensor_sessions import SensorSessionStream
from gridshade.streaming.station_energy import StationEnergyStream
from gridshade.streaming.station_view import NUM_BUCKETS
from gridshade.streaming.tiers import TierStream

STREAMS = (
    "irradiation",
    "sensor-sessions",
    "daily-files",
    "station-energy",
    "tiers",
    "live-loss",
    "benchmark-performance",
)
DAY_BOUND_STREAMS = ("tiers", "live-loss")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, then clean up scratch storage."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gridshade").setLevel(logging.INFO)
    with build_session(options.master) as spark:
        try:
            run(spark, options)
        finally:
            scratch.clear(spark)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command in an existing session."""
    config = options.config
    clock = config.clock(options.clock, options.days)
    sources = config.sources(spark, options.sources)
    options.command(_Commands(spark, options, clock, config.settings(), sources))


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate command-line arguments."""
    parser = argparse.ArgumentParser(prog="gridshade", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command, *parents) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser, *parents],
            help=help_text,
            description=help_text,
        )
        subparser.set_defaults(command=command)
        return subparser

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--sources", help="folder that holds the source tables as NAME.parquet"
    )
    common_parser.add_argument(
        "--config", type=Config.load, default=Config(), help="TOML file"
    )
    common_parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the instant to run for, in UTC unless it names a zone (default: now)",
    )
    common_parser.add_argument(
        "--days", type=int, default=1, help="days to estimate, ending today"
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )

    staging_parser = argparse.ArgumentParser(add_help=False)
    staging_parser.add_argument(
        "--staging", required=True, help="folder of the staged sets"
    )
    staging_parser.add_argument(
        "--cache", help="folder of the history cache (default: STAGING/history)"
    )
    staging_parser.add_argument(
        "--cache-buckets", type=int, help="inverter buckets of newly cached days"
    )

    publish_parser = argparse.ArgumentParser(add_help=False)
    publish_parser.add_argument(
        "--target", help="folder of the result table, unless in a database"
    )
    publish_parser.add_argument(
        "--plain",
        action="store_true",
        help="give a new table a folder per day and no snapshots",
    )

    snapshot_parser = argparse.ArgumentParser(add_help=False)
    snapshot_parser.add_argument(
        "--target", required=True, help="folder of a table with snapshots"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the rows as Parquet (default: show)"
    )

    add_command("daily-run", _Commands.daily_run, staging_parser, publish_parser)
    add_command("extract", _Commands.extract, staging_parser)
    add_command("estimate", _Commands.estimate, staging_parser, publish_parser)
    add_command("replay", _Commands.replay, publish_parser)
    add_command("expired", _Commands.expired, staging_parser)

    refresh_parser = add_command("refresh", _Commands.refresh, staging_parser)
    refresh_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day to compare"
    )

    restore_parser = add_command("restore", _Commands.restore, snapshot_parser)
    restore_parser.add_argument(
        "--version", type=int, required=True, help="as of so many commits"
    )

    changes_parser = add_command(
        "changes", _Commands.changes, snapshot_parser, output_parser
    )
    changes_parser.add_argument(
        "--since", type=int, required=True, help="the version to compare with"
    )
    changes_parser.add_argument(
        "--until", type=int, help="the later version (default: the latest)"
    )

    folders_parser = add_command("folders", _Commands.folders, snapshot_parser)
    filter_group = folders_parser.add_mutually_exclusive_group()
    filter_group.add_argument(
        "--version", type=int, help="as of so many commits (default: the latest)"
    )
    filter_group.add_argument(
        "--superseded", action="store_true", help="those of earlier versions only"
    )
    filter_group.add_argument(
        "--abandoned",
        type=float,
        metavar="HOURS",
        help="those of writes that began over so many hours ago and never committed",
    )

    query_parser = add_command("query", _Commands.query, output_parser)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )

    stream_parser = add_command("stream", _Commands.stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--feeds", required=True, help="files arrive in FEEDS/<table name>"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", type=int, help="run on, with a batch every so many seconds"
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="station buckets of a new job's tables",
    )

    options = parser.parse_args(argv)
    if "target" in options and not (
        options.target or RESULT_TABLE in options.config.tables
    ):
        parser.error("give --target, or a result table in --config")
    if options.command is _Commands.query and not options.sources:
        parser.error("a query needs --sources")
    if options.command is _Commands.query and (
        options.config.estimate or options.config.tables
    ):
        parser.error(
            "a query takes only the calendar from --config, not settings or tables"
        )
    return options


@dataclass(frozen=True)
class _Commands:
    """Subcommand handlers. Each handler's docstring is used as its CLI help text."""

    spark: SparkSession
    options: argparse.Namespace
    clock: RunClock
    settings: Settings
    sources: Sources

    def daily_run(self) -> None:
        """Extract, estimate and publish."""
        run_daily(
            self.clock, self.sources, self._staging(), self._target(), self.settings
        )

    def extract(self) -> None:
        """Stage what the estimate needs and update the history cache."""
        extract_and_stage(self.clock, self.sources, self._staging(), self.settings)

    def estimate(self) -> None:
        """Estimate from what an extract has staged, and publish."""
        staging = self._staging()
        staging.require_extract_for(self.clock)
        publish(
            Estimate(staging, self.clock, self.settings).losses,
            self.clock,
            self._target(),
        )

    def replay(self) -> None:
        """Estimate straight from the sources, leaving staging and cache alone, and publish."""
        losses = Estimate.of(self.sources, self.clock, self.settings).losses
        publish(losses, self.clock, self._target())

    def expired(self) -> None:
        """List the history cache's expired files and folders, which are safe to delete."""
        for path in self._staging().cache.expired_paths():
            print(path)

    def refresh(self) -> None:
        """Fetch anew, and list, the cached days whose source has had late or corrected rows."""
        cache = self._staging().cache
        fetch = self.sources.history_of_days
        days = [
            day
            for day in self.clock.history_days
            if day >= (self.options.since or date.min)
        ]
        for day in cache.refetch(fetch, cache.stale_days(fetch, days)):
            print(day)

    def restore(self) -> None:
        """Put the days of --clock and --days back as they were in an earlier version."""
        print(
            self._snapshots().restore(self.options.version, self.clock.estimated_days)
        )

    def changes(self) -> None:
        """Give the published rows that were added or removed between two versions."""
        self._report(self._snapshots().changes(self.options.since, self.options.until))

    def folders(self) -> None:
        """List the Parquet folders that make up the result table."""
        table = self._snapshots()
        if self.options.abandoned is not None:
            paths = table.abandoned_folders(timedelta(hours=self.options.abandoned))
        elif self.options.superseded:
            paths = table.superseded_folders()
        else:
            paths = table.folders(version=self.options.version)
        for path in paths:
            print(path)

    def query(self) -> None:
        """Run a ready-made query, with default settings, on a folder of source tables."""
        query = all_queries()[self.options.name]
        clock_kwargs = (
            {"clock": self.clock}
            if "clock" in inspect.signature(query).parameters
            else {}
        )
        self._report(query(self.spark, self.options.sources, **clock_kwargs))

    def stream(self) -> None:
        """Let a streaming job process the files that have arrived."""
        if self.options.every:
            run_clock = self.clock if self.options.name in DAY_BOUND_STREAMS else None
            run_at_interval(self._stream_writer(), self.options.every, run_clock)
        else:
            run_available_now(self._stream_writer())

    def _report(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(truncate=False)

    def _snapshots(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.options.target, PUBLISHED_LOSS)

    def _staging(self) -> StagingArea:
        cache_path = self.options.cache or f"{self.options.staging}/history"
        cache = HistoryCache(self.spark, cache_path, self.options.cache_buckets)
        return StagingArea(self.spark, self.options.staging, cache)

    def _target(self) -> ResultTable:
        if path := self.options.target:
            return open_daily_table(
                self.spark, path, PUBLISHED_LOSS, self.options.plain
            )
        return self.options.config.table(self.spark, RESULT_TABLE)

    def _feed(self, table: str) -> DataFrame:
        return Feed(self.spark, f"{self.options.feeds}/{table}", table).stream()

    def _stream_writer(self) -> DataStreamWriter:
        spark = self.spark
        folder = self.options.folder
        utc_offset_hours = self.clock.utc_offset_hours
        num_buckets = self.options.buckets
        match self.options.name:
            case "irradiation":
                job = IrradiationStream(spark, folder, utc_offset_hours)
                return job.writer(self._feed("irradiance_points"))
            case "sensor-sessions":
                job = SensorSessionStream(spark, folder, num_buckets)
                return job.writer(self._feed("irradiance_points"))
            case "daily-files":
                return DailyFileStream(spark, folder).writer(
                    f"{self.options.feeds}/daily_files"
                )
            case "station-energy":
                job = StationEnergyStream(spark, folder, num_buckets)
                return job.writer(self._feed("inverter_day"))
            case "tiers":
                job = TierStream(spark, folder, self.clock, self.settings, num_buckets)
                return job.writer(self._feed("station_day"))
            case "live-loss":
                estimate = Estimate.of(self.sources, self.clock, self.settings)
                job = LiveLossStream(spark, folder, estimate, num_buckets)
                return job.writer(self._feed("inverter_today"))
            case _:
                job = BenchmarkPerformanceStream(
                    spark,
                    folder,
                    self.sources["device"],
                    self.settings,
                    utc_offset_hours,
                    num_buckets,
                )
                return job.writer(
                    self._feed("inverter_today"), self._feed("irradiance_points")
                )
