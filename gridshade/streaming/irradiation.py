"""Incrementally update daily irradiation per sensor from a stream of weather points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from gridshade.clock import DEFAULT_UTC_OFFSET_HOURS
from gridshade.operators.weather import SENSOR_KEYS, usable_points
from gridshade.schemas import INSTANT, IRRADIATION
from gridshade.scratch import write_through
from gridshade.sources.partitioned import PartitionedTable

DAILY_MAXIMA = StructType([*IRRADIATION, StructField("last_point_utc", INSTANT)])


class IrradiationStream:
    """Maintains the maximum value and latest timestamp per sensor and local day under `folder`.

    The result table is the only state. There is no watermark, so late points are always included
    and a sensor whose clock runs ahead cannot cause other points to be dropped. Each batch rewrites
    only the affected date partitions, and merging maxima is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
    ) -> None:
        self.result = PartitionedTable(
            spark, f"{folder}/result", DAILY_MAXIMA, "local_date"
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._last_batch = f"{folder}/last_batch"
        self._utc_offset_hours = utc_offset_hours

    def writer(self, points: DataFrame) -> DataStreamWriter:
        """Build the stream writer for raw weather points."""
        return (
            usable_points(points, self._utc_offset_hours)
            .withColumnsRenamed(
                {"qx012_max": "max_qx012", "point_utc": "last_point_utc"}
            )
            .select(DAILY_MAXIMA.names)
            .writeStream.foreachBatch(self._merge)
            .option("checkpointLocation", self._checkpoint)
        )

    def _merge(self, points: DataFrame, _batch_id: int) -> None:
        updates_df = write_through(_aggregate_daily_maxima(points), self._last_batch)
        affected_dates = self.result.partitions_of(updates_df)
        self.result.rewrite(
            affected_dates,
            lambda df: _aggregate_daily_maxima(df.unionByName(updates_df)),
        )


def _aggregate_daily_maxima(df: DataFrame) -> DataFrame:
    return df.groupBy(*SENSOR_KEYS, "local_date").agg(
        F.max("max_qx012").alias("max_qx012"),
        F.max("last_point_utc").alias("last_point_utc"),
    )
