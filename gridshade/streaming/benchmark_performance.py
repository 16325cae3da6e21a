"""Benchmark yield per unit of irradiation, computed from the reading and weather streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridshade.clock import DEFAULT_UTC_OFFSET_HOURS
from gridshade.functions.values import all_not_null, finite_or_null
from gridshade.operators import weather
from gridshade.operators.scope import is_inverter
from gridshade.operators.versions import LIVE_VERSIONS, VersionSpec
from gridshade.schemas import (
    BENCHMARK_FLAG,
    DATE,
    DOUBLE,
    INSTANT,
    INVERTER_KEYS,
    LONG,
    STATION_DATE_KEYS,
    TEXT,
    table_schema,
)
from gridshade.scratch import write_through
from gridshade.settings import DEFAULT_SETTINGS, Settings
from gridshade.streaming.station_view import NUM_BUCKETS, StationDayView

_READING_KIND = "reading"
_WEATHER_KIND = "weather"

# Weather entries have no device or load time, so deduplication keeps each station-day's max amount.
_ENTRY_VERSIONS = VersionSpec(
    keys=(*STATION_DATE_KEYS, "kind", "device_full_code"),
    precedence=("loaded_at", "amount", "device_capacity"),
)


class BenchmarkPerformanceStream(StationDayView):
    """Combines the benchmark inverters' full-load hours with irradiation per station and day.

    Both streams are written to one journal, so the result does not depend on arrival order.
    """

    journal_schema = table_schema(
        station_code=LONG,
        report_date=DATE,
        kind=TEXT,
        device_full_code=TEXT,
        loaded_at=INSTANT,
        amount=DOUBLE,
        device_capacity=DOUBLE,
    )
    result_schema = table_schema(
        station_code=LONG,
        report_date=DATE,
        benchmark_hours=DOUBLE,
        irradiation=DOUBLE,
        performance_ratio=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        device: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        super().__init__(spark, folder, buckets)
        is_benchmark = is_inverter(settings) & (
            F.col("template_machine") == BENCHMARK_FLAG
        )
        self._benchmarks = device.where(is_benchmark).select(INVERTER_KEYS).distinct()
        self._last_batch = f"{folder}/last_batch"
        self._utc_offset_hours = utc_offset_hours

    def writer(
        self, inverter_today_df: DataFrame, points_df: DataFrame
    ) -> DataStreamWriter:
        """Build the stream writer from streams of live readings and raw weather points."""
        readings_df = (
            LIVE_VERSIONS.keyed(inverter_today_df)
            .join(self._benchmarks, INVERTER_KEYS, "left_semi")
            .withColumnsRenamed({"data_date": "report_date", "daily_gen": "amount"})
            .withColumn("kind", F.lit(_READING_KIND))
        )
        irradiation_df = weather.usable_points(
            points_df, self._utc_offset_hours
        ).select(
            "station_code",
            F.col("local_date").alias("report_date"),
            F.lit(_WEATHER_KIND).alias("kind"),
            F.lit("").alias("device_full_code"),
            F.col("qx012_max").alias("amount"),
        )
        return self._writer(
            readings_df.unionByName(irradiation_df, allowMissingColumns=True)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch, first aggregating its weather points to one per station-day."""
        group_keys = [name for name in batch_df.columns if name != "amount"]
        max_df = batch_df.groupBy(group_keys).agg(
            F.max(finite_or_null("amount")).alias("amount")
        )
        return super().apply(write_through(max_df, self._last_batch), batch_id)

    def current(self, entries_df: DataFrame) -> DataFrame:
        return _ENTRY_VERSIONS.current(entries_df)

    def summarize(self, current_df: DataFrame) -> DataFrame:
        kind = F.col("kind")
        amount = F.col("amount")
        capacity = F.col("device_capacity")
        is_producing = (kind == _READING_KIND) & (amount > 0) & (capacity > 0)
        hours = F.try_divide(
            F.sum(F.when(is_producing, amount)), F.sum(F.when(is_producing, capacity))
        )
        irradiation = F.max(F.when(kind == _WEATHER_KIND, amount)) / weather.WH_PER_KWH
        return (
            current_df.groupBy(STATION_DATE_KEYS)
            .agg(
                hours.alias("benchmark_hours"),
                irradiation.alias("irradiation"),
                F.when(irradiation > 0, hours / irradiation).alias("performance_ratio"),
            )
            .where(all_not_null("benchmark_hours", "irradiation"))
        )
