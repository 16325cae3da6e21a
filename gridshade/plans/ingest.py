"""Jobs that ingest raw data into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.clock import DEFAULT_UTC_OFFSET_HOURS
from gridshade.concurrency import run_concurrently
from gridshade.functions.times import local_time
from gridshade.operators import weather
from gridshade.operators.versions import HISTORY_VERSIONS
from gridshade.schemas import (
    DATE,
    DOUBLE,
    HISTORY_INVERTER_KEYS,
    INSTANT,
    INVERTER_DAY,
    IRRADIANCE_POINTS,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    table_schema,
)
from gridshade.scratch import materialize
from gridshade.sources import daily_files
from gridshade.sources.partitioned import PartitionedTable

WEATHER_POINTS = table_schema(
    db_name=TEXT,
    station_code=LONG,
    sensor_code=TEXT,
    point_utc=INSTANT,
    local_time=TIMESTAMP_NTZ,
    local_date=DATE,
    qx012_max=DOUBLE,
)


def export_points(points: DataFrame, folder: str) -> None:
    """Write raw points as Parquet partitioned by database, the layout the ingest job expects."""
    points.withColumn("export", F.col("db_name")).write.partitionBy("export").parquet(
        folder
    )


def ingest_weather_points(
    spark: SparkSession,
    export_dir: str,
    folder: str,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> PartitionedTable:
    """Rebuild `<folder>/points`, partitioned by local date, from all exports under `export_dir`.

    Non-weather series are skipped; invalid weather points are written to `<folder>/quarantine`
    with a reason. Columns missing from an export are read as null.
    """
    reader = spark.read.schema(IRRADIANCE_POINTS).option("recursiveFileLookup", True)
    points = reader.parquet(export_dir)
    valid_points = weather.usable_points(points, utc_offset_hours).withColumn(
        "local_time", local_time("point_utc", utc_offset_hours)
    )
    table = PartitionedTable(spark, f"{folder}/points", WEATHER_POINTS, "local_date")
    run_concurrently(
        spark,
        lambda: table.overwrite(valid_points),
        lambda: weather.rejected_points(points).write.parquet(
            f"{folder}/quarantine", "overwrite"
        ),
    )
    return table


def ingest_daily_files(validated_lines: DataFrame, folder: str) -> DataFrame:
    """Write invalid daily file lines to `<folder>/quarantine` and return the valid lines."""
    parsed = materialize(validated_lines, "lines")
    daily_files.get_invalid_lines(parsed).write.mode("overwrite").parquet(
        f"{folder}/quarantine"
    )
    return daily_files.get_valid_lines(parsed).drop("cache_date")


class CorrectedHistory:
    """A history table under `folder` that stores the latest reading per inverter and day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = PartitionedTable(
            spark, f"{folder}/readings", INVERTER_DAY, rebalance=False
        )
        self.quarantine = f"{folder}/keyless"

    def merge(self, batch: DataFrame, batch_name: str) -> None:
        """Upsert a batch of readings, rewriting only the affected date partitions.

        Batches may arrive out of order or be replayed. Rows with a null key are quarantined under
        `batch_name`.
        """
        readings = batch.select(INVERTER_DAY.names)
        null_key_rows = HISTORY_VERSIONS.keyless(readings)
        valid_rows = HISTORY_VERSIONS.keyed(readings)

        def upsert(existing: DataFrame) -> DataFrame:
            keys = ["report_date", *HISTORY_INVERTER_KEYS]
            return HISTORY_VERSIONS.current(
                existing.unionByName(valid_rows), keys, in_ranges=True
            )

        run_concurrently(
            batch.sparkSession,
            lambda: self.table.rewrite(self.table.partitions_of(valid_rows), upsert),
            lambda: null_key_rows.write.parquet(
                f"{self.quarantine}/batch={batch_name}", "overwrite"
            ),
        )
