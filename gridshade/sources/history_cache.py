"""Rolling inverter history cache, so each run fetches, parses and aggregates only new days."""

import logging
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.clock import RunClock
from gridshade.concurrency import run_concurrently
from gridshade.functions.values import finite_or_null, total
from gridshade.operators import history
from gridshade.operators.rows import assert_values_in
from gridshade.schemas import HISTORY
from gridshade.scratch import new_scratch_path
from gridshade.sources import daily_files
from gridshade.sources.history_days import DayStore, StoredDay
from gridshade.sources.storage import Storage

logger = logging.getLogger(__name__)

FetchDays = Callable[[list[date]], DataFrame]

DAYS_PER_COMMIT = 20


@dataclass(frozen=True)
class CacheChanges:
    """The days expired, fetched and parsed by a cache sync."""

    expired: list[date]
    fetched: list[date]
    parsed: list[date]


class HistoryCache:
    """Inverter history cached by day under `folder`.

    A cached day comes either from daily CSV files in any subfolder or from a fetch. A fetched day
    is cached only once committed, so a partially written day is fetched again but an empty one is
    not. Only `refetch` reloads a cached day from the source.

    CSV files are never modified. They are parsed once, and the parsed copy stays valid while the
    day's file paths, sizes and modification times are unchanged. For `buckets`, see `DayStore`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._storage = Storage(spark, folder)
        self._store = DayStore(spark, f"{self.folder}/_store", buckets)
        self._listed_stamps: dict[date, str] | None = None

    def reopened(self) -> Self:
        """Return a copy with no cached file listing, as a later run would open it."""
        new_cache = copy(self)
        new_cache._listed_stamps = None
        return new_cache

    def stored_days(self) -> dict[date, int | None]:
        """Map each cached day to its fetch attempt number, or to None if it came from CSV."""
        return {day: entry and entry.attempt for day, entry in self._held().items()}

    def days_in_storage(self) -> list[date]:
        """Return the cached days, plus expired days whose files still exist."""
        return sorted(
            {*self._held(), *self._list_stamps(), *self._store.days_with_files()}
        )

    def sync(
        self, fetch: FetchDays, clock: RunClock, max_concurrency: int = 1
    ) -> CacheChanges:
        """Expire the days before the clock's window, fetch the missing ones and parse new files."""
        self._listed_stamps = None
        expired = self.expire(clock.window_start)
        fetched = self.fill(fetch, clock.history_days, max_concurrency)
        parsed = self.parse_new_files()
        counts = map(len, (expired, fetched, parsed))
        logger.info("history: %d days expired, %d fetched, %d parsed", *counts)
        return CacheChanges(expired, fetched, parsed)

    def expire(self, cutoff: date) -> list[date]:
        """Evict the days before `cutoff` and return them.

        Their files were written by other runs and are not deleted; `expired_paths` lists them.
        """
        expired = [day for day in self._held() if day < cutoff]
        if expired:
            self._store.expire(cutoff)
        return expired

    def expired_paths(self) -> Iterator[str]:
        """Yield the files and folders of expired days that are still in storage."""
        yield from self._store.expired_folders()
        cutoff = self._store.record().kept_from
        if any(day < cutoff for day in self._stamps):
            files_df = daily_files.list_folder(self.spark, self.folder)
            is_expired = daily_files.parse_file_date("file_path") < cutoff
            # Rebalance: toLocalIterator runs a job per partition, and listings have many tiny ones.
            for row in (
                files_df.where(is_expired)
                .select("path")
                .hint("rebalance")
                .toLocalIterator()
            ):
                yield row.path

    def fill(
        self, fetch: FetchDays, days: list[date], max_concurrency: int = 1
    ) -> list[date]:
        """Backfill any of `days` missing from the cache and return them."""
        tasks = self._steps(fetch, days, DAYS_PER_COMMIT)
        return sum(run_concurrently(self.spark, *tasks, at_once=max_concurrency), [])

    def fill_in_steps(
        self, fetch: FetchDays, days: list[date], days_per_commit: int = DAYS_PER_COMMIT
    ) -> Iterator[list[date]]:
        """Run one backfill attempt, yielding each batch of days after it is committed."""
        for task in self._steps(fetch, days, days_per_commit):
            yield task()

    def stale_days(self, fetch: FetchDays, days: list[date]) -> list[date]:
        """Return the cached days in `days` whose rows differ from the source.

        Both sides are scanned once and reduced to a count and a sum of row hashes per day, which
        avoids shuffling the readings.
        """
        days = sorted(self._held().keys() & days)
        if not days:
            return []
        cached_df = self._store.readings(self._readable(days))
        checksums_df = _compute_row_checksums(cached_df, -1).union(
            _compute_row_checksums(_fetch_with_cache_date(fetch, days), 1)
        )
        is_stale = (F.sum("rows") != 0) | (F.sum("digest") != 0)
        stale_df = (
            checksums_df.groupBy("cache_date")
            .agg(is_stale.alias("stale"))
            .where("stale")
        )
        return sorted(row.cache_date for row in stale_df.collect())

    def refetch(self, fetch: FetchDays, days: list[date]) -> list[date]:
        """Refetch the cached days in `days` to pick up late-arriving rows, and return those days.

        Their readings and aggregates are replaced in one commit; no other day is read or
        aggregated. Active readers keep using the old files, which remain until their day expires.
        """
        cached_days = self._held()
        stale_entries = {
            day: cached_days[day] for day in sorted(cached_days.keys() & days)
        }
        if stale_entries:
            origins = dict.fromkeys(stale_entries, _next_attempt(self.stored_days()))
            self._store.add(
                _fetch_with_cache_date(fetch, list(stale_entries)),
                origins,
                stale_entries,
            )
        return list(stale_entries)

    def parse_new_files(self) -> list[date]:
        """Parse and store the CSV days whose parsed copy is missing or stale, and return them."""
        days = [day for day, entry in self._held().items() if not entry]
        if days:
            validated_df = daily_files.validate_folder(self.spark, self.folder, days)
            origins = {day: StoredDay(files=self._stamps[day]) for day in days}
            self._store.add(daily_files.get_valid_lines(validated_df), origins)
        return days

    def read(self) -> DataFrame:
        """Read all cached rows, each with the `cache_date` it is stored under."""
        return self._store.readings(self._readable())

    def station_energy(self) -> DataFrame:
        """Return energy per station and day from each cached day's precomputed aggregates."""
        return history.merge_energy_sums(self._store.energy(self._readable()))

    def inventory(self) -> DataFrame:
        """Return row count, station count, energy and `attempt` per cached day, even if empty."""
        attempts = self.stored_days()
        days_df = self.spark.createDataFrame(
            pa.table(
                {
                    "cache_date": pa.array(list(attempts), pa.date32()),
                    "attempt": pa.array(list(attempts.values()), pa.int32()),
                }
            )
        )
        stats_df = (
            self.read()
            .groupBy("cache_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("station_code").alias("station_count"),
                total(finite_or_null("inverter_actual_power")).alias("energy"),
            )
        )
        return days_df.join(stats_df, "cache_date", "left").fillna(
            0, stats_df.columns[1:]
        )

    def _steps(
        self, fetch: FetchDays, days: list[date], days_per_commit: int
    ) -> list[Callable[[], list[date]]]:
        """Build one attempt's tasks. Each fetches, commits and returns a batch of missing days."""
        attempts = self.stored_days()
        origin = _next_attempt(attempts)

        def fetch_and_commit(batch: list[date]) -> list[date]:
            self._store.add(
                _fetch_with_cache_date(fetch, batch), dict.fromkeys(batch, origin)
            )
            return batch

        missing = sorted(set(days) - set(attempts))
        return [
            partial(fetch_and_commit, list(batch))
            for batch in batched(missing, days_per_commit)
        ]

    def _held(self) -> dict[date, StoredDay | None]:
        """Map cached days, in order, to their entries, or to None if a CSV day needs parsing."""
        record, cached_days = self._store.record(), {}
        for day, fingerprint in self._stamps.items():
            if day >= record.kept_from:
                parsed = record.days.get(day)
                cached_days[day] = (
                    parsed if parsed and parsed.files == fingerprint else None
                )
        cached_days |= {
            day: entry for day, entry in record.days.items() if entry.attempt
        }
        return dict(sorted(cached_days.items()))

    def _readable(self, days: list[date] | None = None) -> list[StoredDay]:
        while None in (cached_days := self._held()).values():
            # Refresh the listing: the files may have changed and been parsed by another run.
            self._listed_stamps = None
            self.parse_new_files()
        return [
            entry for day, entry in cached_days.items() if days is None or day in days
        ]

    @property
    def _stamps(self) -> dict[date, str]:
        if self._listed_stamps is None:
            self._listed_stamps = self._list_stamps()
        return self._listed_stamps

    def _list_stamps(self) -> dict[date, str]:
        if all(name.startswith("_") for name in self._storage.names(self.folder)):
            return {}
        return daily_files.get_day_fingerprints(
            daily_files.list_folder(self.spark, self.folder)
        )


class TemporaryHistoryCache(HistoryCache):
    """A cache in the run's scratch space, seeded with daily files from an archive of CSV lines.

    It owns its folder and every file in it, so it also deletes the files of expired days.
    """

    def __init__(self, archive_df: DataFrame) -> None:
        super().__init__(
            archive_df.sparkSession,
            new_scratch_path(archive_df.sparkSession, "history"),
        )
        daily_files.unpack_archive(archive_df, self.folder)

    def expire(self, cutoff: date) -> list[date]:
        """Evict the days before `cutoff`, delete their files and return the evicted days."""
        expired = super().expire(cutoff)
        for path in self.expired_paths():
            self._storage.filesystem.delete(self._storage.hadoop_path(path), True)
        self._listed_stamps = {
            day: fingerprint
            for day, fingerprint in self._stamps.items()
            if day >= cutoff
        }
        return expired


def _next_attempt(attempts: dict[date, int | None]) -> StoredDay:
    return StoredDay(attempt=max(filter(None, attempts.values()), default=0) + 1)


def _fetch_with_cache_date(fetch: FetchDays, days: list[date]) -> DataFrame:
    df = assert_values_in(fetch(days), "report_date", days)
    return df.withColumn("cache_date", F.col("report_date"))


def _compute_row_checksums(df: DataFrame, sign: int) -> DataFrame:
    """Return a signed count and hash per row, whose sums are order-independent and can't overflow."""
    columns = [F.col(field.name).cast(field.dataType) for field in HISTORY]
    # xxhash64 skips nulls, so hash null flags too to detect a value shifted to the next column.
    digest = F.xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(20, 0)"
    )
    return df.select(
        "cache_date", F.lit(sign).alias("rows"), (digest * sign).alias("digest")
    )
