"""Update station tiers as log entries are drafted, approved, amended and withdrawn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridshade.clock import RunClock
from gridshade.operators.scope import is_approved, is_curtailed, log_window
from gridshade.operators.tiers import tier_of
from gridshade.operators.versions import VersionSpec
from gridshade.schemas import (
    DATE,
    DOUBLE,
    INSTANT,
    INT,
    LONG,
    STATION_DATE_KEYS,
    TEXT,
    table_schema,
)
from gridshade.settings import DEFAULT_SETTINGS, Settings
from gridshade.streaming.station_view import NUM_BUCKETS, StationDayView

_ENTRY_VERSIONS = VersionSpec(
    keys=(*STATION_DATE_KEYS, "logged_date"),
    precedence=("loaded_at", "check_status", "limit_power"),
)


class TierStream(StationDayView):
    """Maintains station tiers as of `clock.today`, which is stored as the result's `report_date`.

    The daily job counts every approved row, whereas this stream uses only each date's latest entry.
    """

    journal_schema = table_schema(
        station_code=LONG,
        report_date=DATE,
        logged_date=DATE,
        loaded_at=INSTANT,
        check_status=INT,
        limit_power=DOUBLE,
    )
    result_schema = table_schema(
        station_code=LONG, report_date=DATE, curtailed_days=LONG, tier=TEXT
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clock: RunClock,
        settings: Settings = DEFAULT_SETTINGS,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        super().__init__(spark, folder, buckets)
        self.clock = clock
        self.settings = settings

    def writer(self, station_day: DataFrame) -> DataStreamWriter:
        """Build the stream writer for station log rows."""
        entries = log_window(station_day, self.clock).withColumns(
            {
                "logged_date": F.col("report_date"),
                "report_date": F.lit(self.clock.today),
            }
        )
        return self._writer(entries, self.clock.today)

    def current(self, entries: DataFrame) -> DataFrame:
        return _ENTRY_VERSIONS.current(entries)

    def summarize(self, current_df: DataFrame) -> DataFrame:
        return (
            current_df.where(is_approved() & is_curtailed())
            .groupBy(STATION_DATE_KEYS)
            .agg(F.count("*").alias("curtailed_days"))
            .withColumn("tier", tier_of("curtailed_days", self.settings))
        )
