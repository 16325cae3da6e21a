"""Sessionize weather points per sensor to expose gaps in the irradiation data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from gridshade.operators.rows import repartition_by_keys, with_computed_once
from gridshade.operators.scope import filter_to_stations
from gridshade.operators.weather import SENSOR_KEYS, usable_points
from gridshade.schemas import DATE, INSTANT, LONG, TEXT, table_schema
from gridshade.scratch import write_through
from gridshade.sources.partitioned import BucketedTable
from gridshade.streaming.station_view import NUM_BUCKETS, StationDayView

SESSIONS = table_schema(
    db_name=TEXT,
    station_code=LONG,
    sensor_code=TEXT,
    session_start=INSTANT,
    session_end=INSTANT,
    point_times=LONG,
)

MAX_GAP = timedelta(minutes=10)
MAX_DELAY = timedelta(hours=48)

_SENSOR_DAY = [*SENSOR_KEYS, "report_date"]


class SensorSessionStream(StationDayView):
    """Maintains both open and closed sessions in the `sessions` table.

    A point is dropped if its event time is after its arrival time or more than `MAX_DELAY` before
    it. This check depends only on the point itself, so batches may arrive out of order and source
    databases may lag each other.

    The journal stores point timestamps, and `result` stores sessions split at local midnight. Each
    batch recomputes these daily sessions for the affected days, then merges them across days for
    the affected stations.
    """

    journal_schema = table_schema(
        db_name=TEXT,
        station_code=LONG,
        sensor_code=TEXT,
        report_date=DATE,
        point_utc=INSTANT,
    )
    result_schema = StructType([*SESSIONS, StructField("report_date", DATE)])

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS
    ) -> None:
        super().__init__(spark, folder, buckets)
        self.sessions = BucketedTable(spark, f"{folder}/sessions", SESSIONS, buckets)
        self._last_batch = f"{folder}/last_batch"

    def writer(self, points: DataFrame) -> DataStreamWriter:
        """Build the stream writer for raw weather points."""
        delay_micros = F.unix_micros("loaded_at") - F.unix_micros("point_utc")
        on_time_df = usable_points(points).where(
            delay_micros.between(0, MAX_DELAY // timedelta.resolution)
        )
        return self._writer(on_time_df.withColumnRenamed("local_date", "report_date"))

    def apply(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch and replace the sessions of the affected stations."""
        changed_keys = super().apply(write_through(entries, self._last_batch), batch_id)
        stations = changed_keys.select("station_code").distinct()
        affected_partitions = self.sessions.partitions_of(stations)
        daily_sessions = filter_to_stations(
            self.result.read(self.result.days_of(affected_partitions)), stations
        )
        updates_df = _merge_periods(daily_sessions, SENSOR_KEYS)
        self.sessions.rewrite(
            affected_partitions,
            lambda df: df.join(stations, "station_code", "left_anti").unionByName(
                updates_df
            ),
        )
        return changed_keys

    def current(self, entries: DataFrame) -> DataFrame:
        return repartition_by_keys(
            entries, _SENSOR_DAY, lambda df: df.distinct()
        ).distinct()

    def summarize(self, current_df: DataFrame) -> DataFrame:
        def is_session_boundary(index: Column) -> Column:
            current_ts, previous_ts = (
                F.unix_seconds(F.get("times", i)) for i in (index, index - 1)
            )
            return F.coalesce(
                current_ts - previous_ts > MAX_GAP.total_seconds(), F.lit(True)
            )

        # Each array is bounded by the number of seconds in a day. Spark uses sort-based aggregation
        # to collect the timestamps, and sorting is fastest on a hash of the keys.
        sensor_days = current_df.groupBy(
            F.xxhash64(*_SENSOR_DAY).alias("key_hash"), *_SENSOR_DAY
        ).agg(F.sort_array(F.collect_set("point_utc")).alias("times"))
        boundaries = F.filter(
            F.sequence(F.lit(0), F.array_size("times")), is_session_boundary
        )
        start = F.col("start")
        end = F.get("borders", F.col("piece") + 1)
        return (
            with_computed_once(sensor_days, borders=boundaries)
            .select("*", F.posexplode("borders").alias("piece", "start"))
            .where(end.isNotNull())
            .select(
                *_SENSOR_DAY,
                F.get("times", start).alias("session_start"),
                F.get("times", end - 1).alias("session_end"),
                (end - start).cast("bigint").alias("point_times"),
            )
        )


def _merge_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Merge disjoint periods that are at most `MAX_GAP` apart."""
    window = Window.partitionBy(keys).orderBy("session_start")
    gap_seconds = F.unix_seconds("session_start") - F.unix_seconds(
        F.lag("session_end").over(window)
    )
    return (
        periods.withColumn("after_gap", gap_seconds > MAX_GAP.total_seconds())
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("point_times").alias("point_times"),
        )
        .drop("session")
    )
