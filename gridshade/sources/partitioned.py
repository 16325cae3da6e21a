"""Plain partitioned Parquet tables with partition-level updates that jobs can safely rerun."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridshade.operators.rows import assert_values_in
from gridshade.sources.storage import Storage

PartitionValue = date | int | str


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the Parquet files in `folders`, or return an empty DataFrame if no folders are given."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_empty_df(spark, schema)
    )


class PartitionedTable:
    """A Parquet table under `path`, partitioned by a date or integer column.

    Any Parquet reader can read the table. It supports one writer at a time. If the input is always
    range-partitioned by the partition column, disable `rebalance` to write without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str = "report_date",
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._storage = Storage(spark, path)
        self._staged_rows = f"{self.path}/_rewrite/rows"
        self._pending_marker = f"{self.path}/_rewrite/pending.json"

    def folder_of(self, partition: PartitionValue) -> str:
        """Return the path of a partition's folder."""
        return f"{self.path}/{self.partition_by}={partition}"

    def existing(self, partitions: Iterable[PartitionValue] | None = None) -> list[str]:
        """List the partitions that exist in storage, optionally limited to `partitions`."""
        prefix = f"{self.partition_by}="
        names = self._storage.names(self.path)
        present = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return sorted(
            present if partitions is None else present & set(map(str, partitions))
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct non-null partition values in `df`, sorted."""
        values_df = self._placed(df).select(self.partition_by).dropna()
        return sorted(row[0] for row in values_df.distinct().collect())

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read `partitions` (default: all). A table that does not exist yet reads as empty."""
        folders = [self.folder_of(partition) for partition in self.existing(partitions)]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows. A retry appends them again, so readers must tolerate duplicates."""
        self._writer(self._placed(df)).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        writer = self._writer(self._placed(df)).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.path)

    def replace(self, df: DataFrame, partitions: Iterable[PartitionValue]) -> None:
        """Overwrite `partitions` with `df`, truncating any that have no rows in it.

        The old rows stay readable until the new ones are fully written. A row outside `partitions`
        fails the write before anything has changed.
        """
        partitions = list(partitions)
        folders = [self.folder_of(partition) for partition in self.existing(partitions)]
        old_files = {folder: self._storage.any_data_file(folder) for folder in folders}
        writer = self._writer(
            assert_values_in(self._placed(df), self.partition_by, partitions)
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        # Dynamic overwrite skips partitions with no new rows, so truncate any with old files left.
        for folder, old_file in old_files.items():
            if old_file and self._storage.exists(old_file):
                empty_df = create_empty_df(self.spark, self.schema).drop(
                    self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(folder)

    def rewrite(
        self,
        partitions: Iterable[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` by applying `transform`, which must be idempotent, to their rows.

        Swapping partition folders is not atomic and overwrites the input, so the new rows are
        staged first. An interrupted swap is completed by the next call.
        """
        self.recover()
        partitions = [str(partition) for partition in partitions]
        if not partitions:
            return
        transformed_df = transform(self.read(partitions)).select(self.schema.names)
        if not self.existing(partitions):
            self.replace(transformed_df, partitions)
            return
        staged_df = assert_values_in(
            self._placed(transformed_df), self.partition_by, partitions
        )
        staged_df.write.mode("overwrite").parquet(self._staged_rows)
        self._storage.write_json(self._pending_marker, partitions)
        self.recover()

    def recover(self) -> None:
        """Complete any pending rewrite from its staged rows."""
        partitions = self._storage.read_json(self._pending_marker)
        if partitions:
            self.replace(
                self.spark.read.schema(self.schema).parquet(self._staged_rows),
                partitions,
            )
            self._storage.write_json(self._pending_marker, [])

    def _placed(self, df: DataFrame) -> DataFrame:
        """Return `df` with its partition column. Subclasses override this to derive the column."""
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = df.select(*dict.fromkeys([*self.schema.names, self.partition_by]))
        if self._rebalance:
            # Rebalancing evens out file sizes by merging small partitions and splitting large ones.
            output_df = output_df.hint("rebalance", self.partition_by)
        return output_df.write.partitionBy(self.partition_by)


class BucketedTable(PartitionedTable):
    """A table partitioned by station hash bucket and, if it has a `report_date`, by day.

    Updating a few stations reads and rewrites only their buckets. The bucket count is fixed when
    the table is first opened.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, buckets: int
    ) -> None:
        super().__init__(spark, path, schema, "bucket")
        if buckets < 1:
            raise ValueError("buckets must be at least 1")
        marker_path = f"{self.path}/_buckets.json"
        self.buckets = self._storage.read_json(marker_path)
        if self.buckets is None:
            self.buckets = buckets
            self._storage.write_json(marker_path, buckets)

    def days_of(self, buckets: Iterable[PartitionValue]) -> list[str]:
        """List the existing partitions of `buckets` across all days."""
        bucket_ids = set(map(str, buckets))
        return [
            name for name in self.existing() if name.partition("_")[0] in bucket_ids
        ]

    def _placed(self, df: DataFrame) -> DataFrame:
        date_columns = ["report_date"] if "report_date" in self.schema.names else []
        bucket_id = F.pmod(F.xxhash64("station_code"), F.lit(self.buckets))
        return df.withColumn(
            self.partition_by, F.concat_ws("_", bucket_id, *date_columns)
        )
