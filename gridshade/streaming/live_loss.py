"""Incrementally update today's loss per station from a stream of live inverter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridshade.operators import hours, loss
from gridshade.operators.versions import LIVE_VERSIONS, VersionSpec
from gridshade.plans.estimate import Estimate
from gridshade.schemas import (
    DATE,
    DOUBLE,
    INSTANT,
    INVERTER_KEYS,
    LONG,
    LOSS,
    TEXT,
    table_schema,
)
from gridshade.scratch import materialize
from gridshade.streaming.station_view import NUM_BUCKETS, StationDayView

_READING_VERSIONS = VersionSpec(
    (*INVERTER_KEYS, "report_date"), LIVE_VERSIONS.precedence
)


class LiveLossStream(StationDayView):
    """Estimates losses from the latest reading of each inverter.

    Tiers, roles and ratios don't depend on today's readings. They are loaded from `estimate` once,
    so micro-batches never scan the history.
    """

    journal_schema = table_schema(
        station_code=LONG,
        device_full_code=TEXT,
        report_date=DATE,
        loaded_at=INSTANT,
        daily_gen=DOUBLE,
        device_capacity=DOUBLE,
    )
    result_schema = LOSS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        estimate: Estimate,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        super().__init__(spark, folder, buckets)
        self.clock = estimate.clock
        self.settings = estimate.settings
        self._ratios = materialize(estimate.ratios, "ratios")
        self._tiers = estimate.tiers
        self._roles = estimate.roles

    def writer(self, inverter_today: DataFrame) -> DataStreamWriter:
        """Build the stream writer for live inverter readings."""
        readings = LIVE_VERSIONS.keyed(inverter_today).withColumnRenamed(
            "data_date", "report_date"
        )
        in_estimate_window = F.col("report_date").between(
            self.clock.first_day, self.clock.today
        )
        return self._writer(readings.where(in_estimate_window), self.clock.today)

    def current(self, entries: DataFrame) -> DataFrame:
        return _READING_VERSIONS.current(entries)

    def summarize(self, current_df: DataFrame) -> DataFrame:
        loss_terms = loss.inverter_terms(
            hours.inverter_output(current_df, self._roles), self._ratios
        )
        return loss.positive_losses(loss_terms, self._tiers, self.settings)
