"""A versioned daily table in which any number of days can be replaced or cleared atomically."""

import re
import time
from collections.abc import Iterable
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridshade.operators.rows import assert_values_in
from gridshade.sources.manifest import Manifest
from gridshade.sources.partitioned import PartitionedTable, read_folders
from gridshade.sources.storage import Storage

# Batch names include the write's start time (epoch seconds), as some stores lack folder timestamps.
_BATCH_NAME = re.compile(r"(\d+)-[0-9a-f]{32}")


class SnapshotTable:
    """Parquet files under `path`, with a manifest mapping each `report_date` to its folder.

    A write adds new folders and then commits one manifest version. Writes are atomic even if
    interrupted, readers get snapshot isolation, and concurrent writers are supported. Earlier
    versions stay readable as long as their folders are retained.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.manifest = Manifest(spark, f"{self.path}/_manifest")
        self._storage = Storage(spark, path)

    def replace(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite `days` with `df`, clearing any that have no rows in it.

        A row outside `days` fails the write and leaves the table unchanged.
        """
        # The underscore hides batches from readers that ignore the manifest and would mix versions.
        batch = f"_batches/{int(time.time())}-{uuid4().hex}"
        target_folders = {str(day): f"{batch}/day={day}" for day in days}
        validated_df = assert_values_in(
            df.select(self.schema.names), "report_date", target_folders
        )
        output_df = validated_df.withColumn("day", F.col("report_date")).hint(
            "rebalance", "day"
        )
        output_df.write.partitionBy("day").parquet(f"{self.path}/{batch}")
        written_folders = {
            day: folder
            for day, folder in target_folders.items()
            if self._storage.exists(f"{self.path}/{folder}")
        }
        self._commit(set(target_folders), written_folders)

    def restore(self, version: int, days: Iterable[date]) -> int:
        """Roll `days` back to an earlier version and return the new version number.

        This reverts a bad run in one metadata-only commit, which can itself be reverted. If a
        required folder has been deleted, it fails and leaves the table unchanged.
        """
        days, snapshot = set(map(str, days)), self.manifest.read(version)
        restored_folders = {day: snapshot[day] for day in snapshot.keys() & days}
        for day, folder in restored_folders.items():
            if not self._storage.exists(f"{self.path}/{folder}"):
                raise FileNotFoundError(
                    f"the rows of {day} in version {version} have been deleted"
                )
        return self._commit(days, restored_folders)

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the row-level diff from version `since` to version `until` (default: latest).

        `copies` is the net change in a row's count: positive if added, negative if removed. Only
        days whose folders differ are read, regardless of table size.
        """
        before, after = (
            set(self.folders(version=version)) for version in (since, until)
        )

        def read_with_sign(folders: set[str], sign: int) -> DataFrame:
            df = read_folders(self.spark, sorted(folders), self.schema)
            return df.withColumn("copies", F.lit(sign))

        signed_df = read_with_sign(after - before, 1).union(
            read_with_sign(before - after, -1)
        )
        diff_df = signed_df.groupBy(self.schema.names).agg(
            F.sum("copies").alias("copies")
        )
        return diff_df.where(F.col("copies") != 0)

    def read(
        self, days: Iterable[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read `days` (default: all) as of `version` (default: latest)."""
        return read_folders(self.spark, self.folders(days, version), self.schema)

    def folders(
        self, days: Iterable[date] | None = None, version: int | None = None
    ) -> list[str]:
        """List the folders `read` scans. The files have all columns, so any Parquet reader works."""
        snapshot = self.manifest.read(version)
        selected_days = (
            snapshot if days is None else snapshot.keys() & set(map(str, days))
        )
        return [f"{self.path}/{snapshot[day]}" for day in sorted(selected_days)]

    def superseded_folders(self) -> list[str]:
        """List folders referenced only by earlier versions. Never includes in-progress writes."""
        all_folders, latest_folders = set(), set()
        for snapshot in self.manifest.documents():
            latest_folders = {f"{self.path}/{folder}" for folder in snapshot.values()}
            all_folders |= latest_folders
        return sorted(filter(self._storage.exists, all_folders - latest_folders))

    def abandoned_folders(self, longest_write: timedelta) -> list[str]:
        """List orphaned folders from interrupted or failed writes, which no version references.

        Writes that started less than `longest_write` ago may still commit, so they are excluded.
        """
        if longest_write <= timedelta():
            raise ValueError(
                "a write takes some time, so longest_write must be above zero"
            )
        cutoff = time.time() - longest_write.total_seconds()
        matches = map(
            _BATCH_NAME.fullmatch, self._storage.names(f"{self.path}/_batches")
        )
        orphaned = {
            f"_batches/{match[0]}"
            for match in matches
            if match and int(match[1]) < cutoff
        }
        for snapshot in self.manifest.documents():
            orphaned -= {folder.rpartition("/")[0] for folder in snapshot.values()}
        return [f"{self.path}/{batch}" for batch in sorted(orphaned)]

    def _commit(self, days: set[str], folders: dict[str, str]) -> int:
        """Commit a version that maps `days` to their `folders`, removing days that have none."""
        return self.manifest.commit(
            lambda snapshot: {day: snapshot[day] for day in snapshot.keys() - days}
            | folders
        )


def open_daily_table(
    spark: SparkSession, path: str, schema: StructType, plain: bool = False
) -> SnapshotTable | PartitionedTable:
    """Open the table at `path` in its existing layout. New tables use snapshots unless `plain`."""
    snapshot_table = SnapshotTable(spark, path, schema)
    plain_table = PartitionedTable(spark, path, schema)
    if snapshot_table.manifest.versions():
        return snapshot_table
    return plain_table if plain or plain_table.existing() else snapshot_table
