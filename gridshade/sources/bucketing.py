"""Read and write bucketed Parquet files so that joins can avoid a shuffle.

Spark supports bucketing only through its catalog, so an external table is registered just long
enough to write the files or resolve a scan. No metastore is required, and no catalog entry is
left behind.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridshade.sizes import estimate_size_bytes

_BUCKET_BYTES = 64 << 20


@dataclass(frozen=True)
class BucketSpec:
    """A layout that assigns rows to `count` buckets by the hash of `keys`."""

    keys: Sequence[str]
    count: int

    def write(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        """Write `df` to a new folder: one file per partition and bucket, or several if large."""
        bucket_id = F.pmod(F.hash(*self.keys), F.lit(self.count))
        rebalanced = df.withColumn("bucket", bucket_id).hint(
            "rebalance", *partition_by, "bucket"
        )
        writer = rebalanced.drop("bucket").write.partitionBy(*partition_by)
        with _temporary_table_name(df.sparkSession) as name:
            writer.bucketBy(self.count, *self.keys).saveAsTable(
                name, "parquet", path=folder
            )

    def read(
        self, spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read one or more partition folders, given relative to `root`, as a bucketed table."""
        pattern = f"{root}/{{{','.join(folders)}}}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION '{pattern}'"
                f" CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
            )
            return spark.table(name)


def choose_bucket_count(df: DataFrame) -> int:
    """Choose a bucket count from the estimated size, capped at the shuffle partition count."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(math.ceil(estimate_size_bytes(df) / _BUCKET_BYTES), shuffle_partitions), 1
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.gridshade_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
