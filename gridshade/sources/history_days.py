"""Parquet storage for the history cache: daily readings and per-station energy aggregates.

Days are written in immutable batches and become visible only once committed to the manifest.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.operators import history
from gridshade.schemas import (
    DATE,
    DOUBLE,
    HISTORY,
    HISTORY_INVERTER_KEYS,
    LONG,
    table_schema,
)
from gridshade.sources.bucketing import BucketSpec, choose_bucket_count
from gridshade.sources.manifest import Manifest
from gridshade.sources.partitioned import create_empty_df, read_folders
from gridshade.sources.storage import Storage

READINGS = table_schema(
    **{field.name: field.dataType for field in HISTORY}, cache_date=DATE
)
ENERGY = table_schema(station_code=LONG, report_date=DATE, energy=DOUBLE, readings=LONG)

_PARTITION_COLUMNS = ["day", "content"]


@dataclass(frozen=True)
class StoredDay:
    """A manifest entry recording one day's origin and location.

    Attributes:
        attempt: the fetch attempt number; None for a day parsed from CSV files.
        files: the fingerprint of the source files, for a day parsed from CSV.
        folder: the path relative to the store root; None if the day has no rows.
        buckets: the bucket count of its readings, which are bucketed by inverter.
    """

    attempt: int | None = None
    files: str | None = None
    folder: str | None = None
    buckets: int | None = None


@dataclass(frozen=True)
class Record:
    """One version of the manifest.

    Attributes:
        days: the entry for each committed day.
        kept_from: the retention cutoff; earlier days have expired unless fetched again.
        buckets: the bucket count for new days; None until the first write.
    """

    days: dict[date, StoredDay]
    kept_from: date = date.min
    buckets: int | None = None

    @staticmethod
    def from_json(document: dict) -> "Record":
        """Deserialize a manifest document, which may be empty."""
        if not document:
            return Record({})
        days = {
            date.fromisoformat(day): StoredDay(**entry)
            for day, entry in document["days"].items()
        }
        return Record(
            days, date.fromisoformat(document["kept_from"]), document["buckets"]
        )

    def to_json(self) -> dict:
        """Serialize the record to a manifest document."""
        days = {str(day): asdict(entry) for day, entry in sorted(self.days.items())}
        return {"days": days, "kept_from": str(self.kept_from), "buckets": self.buckets}


class DayStore:
    """Daily history under `folder`. If concurrent runs store the same day, the first commit wins.

    Readings are bucketed by inverter, which reduces skew from very large stations and avoids a
    shuffle in the registry join. Unless `buckets` is given, new days reuse the latest bucket
    count, and the first write derives it from its source data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        if buckets is not None and buckets < 1:
            raise ValueError("buckets must be at least 1")
        self.spark = spark
        self._storage = Storage(spark, folder)
        self._root = self._storage.qualified(folder)
        self._buckets = buckets
        self._choosing_buckets = Lock()
        self._manifest = Manifest(spark, f"{self._root}/manifest")

    def record(self) -> Record:
        """Return the latest manifest record, excluding days whose folder has been deleted."""
        return self._intact(self._manifest.read())

    def add(
        self,
        df: DataFrame,
        origins: Mapping[date, StoredDay],
        stale_entries: Mapping[date, StoredDay | None] | None = None,
    ) -> None:
        """Write history rows by `cache_date` as the full contents of the days in `origins`.

        A previously fetched day is replaced only if its entry still matches `stale_entries`.
        """
        stale_entries = stale_entries or {}
        with self._choosing_buckets:
            num_buckets = self._buckets = (
                self._buckets or self.record().buckets or choose_bucket_count(df)
            )
        batch = f"batches/{uuid4().hex[:12]}"
        batch_path = f"{self._root}/{batch}"
        BucketSpec(HISTORY_INVERTER_KEYS, num_buckets).write(
            _add_partition_columns(df.select(READINGS.names), "readings"),
            batch_path,
            _PARTITION_COLUMNS,
        )
        new_entries = dict(origins)
        for day in self._days_in(batch):
            new_entries[day] = replace(
                origins[day], folder=f"{batch}/day={day}", buckets=num_buckets
            )

        producing_df = history.filter_producing_readings(
            self.readings(new_entries.values())
        )
        energy_df = history.station_energy(producing_df, per=["cache_date"])
        output_df = _add_partition_columns(energy_df, "energy").drop("cache_date")
        output_df.write.partitionBy(_PARTITION_COLUMNS).mode("append").parquet(
            batch_path
        )

        def merge_batch(record: Record) -> Record:
            retained = {
                day: entry
                for day, entry in record.days.items()
                if entry.attempt and entry != stale_entries.get(day)
            }
            return replace(
                record, days=record.days | new_entries | retained, buckets=num_buckets
            )

        self._commit(merge_batch)

    def expire(self, cutoff: date) -> None:
        """Expire the days before `cutoff`. Their files remain; `expired_folders` lists them."""

        def drop_expired_days(record: Record) -> Record:
            days = {day: entry for day, entry in record.days.items() if day >= cutoff}
            return replace(record, days=days, kept_from=max(cutoff, record.kept_from))

        self._commit(drop_expired_days)

    def readings(self, days: Iterable[StoredDay]) -> DataFrame:
        """Read the rows of `days`. The planner uses bucketing only if all share a bucket count."""
        folders_by_bucket_count: dict[int, list[str]] = {}
        for day in days:
            if day.folder:
                folders_by_bucket_count.setdefault(day.buckets, []).append(
                    f"{day.folder}/content=readings"
                )
        dfs = [
            BucketSpec(HISTORY_INVERTER_KEYS, num_buckets).read(
                self.spark, self._root, folders, READINGS
            )
            for num_buckets, folders in folders_by_bucket_count.items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self.spark, READINGS)
        )

    def energy(self, days: Iterable[StoredDay]) -> DataFrame:
        """Read each day's precomputed sums of valid readings, per station and `report_date`."""
        folders = (
            f"{self._root}/{day.folder}/content=energy" for day in days if day.folder
        )
        return read_folders(
            self.spark, list(filter(self._storage.exists, folders)), ENERGY
        )

    def days_with_files(self) -> set[date]:
        """Return the days that have files in storage, whether or not the manifest lists them."""
        return {day for batch in self._batches() for day in self._days_in(batch)}

    def expired_folders(self) -> Iterator[str]:
        """Yield the folders of expired days, or the batch folder if all its days have expired."""
        record = self.record()
        active_folders = {entry.folder for entry in record.days.values()}
        for batch in self._batches():
            days = self._days_in(batch)
            candidates = (
                f"{batch}/day={day}" for day in days if day < record.kept_from
            )
            expired = [folder for folder in candidates if folder not in active_folders]
            for folder in [batch] if days and len(expired) == len(days) else expired:
                yield f"{self._root}/{folder}"

    def _batches(self) -> list[str]:
        return [
            f"batches/{name}" for name in self._storage.names(f"{self._root}/batches")
        ]

    def _days_in(self, batch: str) -> list[date]:
        parts = (
            name.partition("=") for name in self._storage.names(f"{self._root}/{batch}")
        )
        return [
            date.fromisoformat(value) for column, _, value in parts if column == "day"
        ]

    def _intact(self, document: dict) -> Record:
        """Deserialize a manifest document, dropping days whose folder has since been deleted."""
        record = Record.from_json(document)
        days = {
            day: entry
            for day, entry in record.days.items()
            if not entry.folder or self._storage.exists(f"{self._root}/{entry.folder}")
        }
        return replace(record, days=days)

    def _commit(self, update: Callable[[Record], Record]) -> None:
        self._manifest.commit(lambda document: update(self._intact(document)).to_json())


def _add_partition_columns(df: DataFrame, content: str) -> DataFrame:
    return df.withColumns({"day": F.col("cache_date"), "content": F.lit(content)})
