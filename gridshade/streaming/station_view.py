"""Base class for streaming jobs that maintain station-day aggregates with late corrections."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridshade.concurrency import run_concurrently
from gridshade.schemas import STATION_DATE_KEYS
from gridshade.scratch import write_through
from gridshade.sources.partitioned import BucketedTable

COMPACT_EVERY = 50
# Sufficient for a few thousand stations. Target a few hundred megabytes per bucket per day.
NUM_BUCKETS = 4


class StationDayView(ABC):
    """A materialized view under `folder` in which each row depends on one station-day's input.

    Corrections can arrive arbitrarily late, so a watermark could never evict streaming state.
    Input rows are appended to a journal instead. Both the journal and the result are partitioned by
    day and station bucket. Each batch reads only the affected buckets, recomputes its station-days
    and upserts them, deleting any that no longer produce a row. `current` deduplicates entries, so
    batch retries are idempotent.
    """

    journal_schema: StructType
    result_schema: StructType

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = NUM_BUCKETS,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.spark = spark
        self.journal = BucketedTable(
            spark, f"{folder}/journal", self.journal_schema, buckets
        )
        self.result = BucketedTable(
            spark, f"{folder}/result", self.result_schema, buckets
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._last_changes = f"{folder}/last_changes"
        self._compact_every = compact_every

    @abstractmethod
    def current(self, entries: DataFrame) -> DataFrame:
        """Drop duplicate and superseded journal entries, regardless of input order."""

    @abstractmethod
    def summarize(self, current_df: DataFrame) -> DataFrame:
        """Aggregate current journal entries into result rows for their station-days."""

    def apply(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch of journal entries and return its distinct station-day keys."""
        self.journal.recover()
        changed_keys, _ = run_concurrently(
            self.spark,
            lambda: write_through(
                entries.select(STATION_DATE_KEYS).distinct(), self._last_changes
            ),
            lambda: self.journal.append(entries),
        )
        affected_partitions = self.journal.partitions_of(changed_keys)
        affected_entries = self.journal.read(affected_partitions).join(
            changed_keys, STATION_DATE_KEYS, "left_semi"
        )
        updates_df = self.summarize(self.current(affected_entries))
        self.result.rewrite(
            affected_partitions,
            lambda df: df.join(
                changed_keys, STATION_DATE_KEYS, "left_anti"
            ).unionByName(updates_df),
        )
        if (batch_id + 1) % self._compact_every == 0:
            self.journal.rewrite(affected_partitions, self.current)
        return changed_keys

    def _writer(
        self, entries: DataFrame, run_date: date | None = None
    ) -> DataStreamWriter:
        """Build the stream writer. Each `run_date` gets a new checkpoint and rereads all input."""
        checkpoint = f"{self._checkpoint}/{run_date}" if run_date else self._checkpoint
        writer = entries.select(self.journal_schema.names).writeStream.foreachBatch(
            self._on_batch
        )
        return writer.option("checkpointLocation", checkpoint)

    def _on_batch(self, entries: DataFrame, batch_id: int) -> None:
        self.apply(entries, batch_id)
