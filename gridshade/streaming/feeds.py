"""File-based streaming sources, with helpers to run queries and replay stored tables."""

from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridshade.clock import RunClock
from gridshade.operators.versions import split_by_arrival
from gridshade.schemas import SOURCE_TABLES
from gridshade.sources.storage import Storage


class DayEndedError(RuntimeError):
    """Raised when a query scoped to a single day runs past local midnight."""


class Feed:
    """A landing directory for the Parquet files of one source table."""

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = SOURCE_TABLES[table]

    def stream(self, max_bytes_per_batch: str | None = None) -> DataFrame:
        """Read the feed as a stream. Set a limit such as "64g" to split a backlog into batches."""
        Storage(self.spark, self.folder).make_folder(self.folder)
        reader = self.spark.readStream.schema(self.schema)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the landing directory."""
        df.select(self.schema.names).write.mode("append").parquet(self.folder)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query, process all available data, and stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_at_interval(
    writer: DataStreamWriter, interval_seconds: int, clock: RunClock | None = None
) -> None:
    """Run a streaming query, triggering a micro-batch every `interval_seconds`.

    A query scoped to the day of `clock` would ignore the next day's rows, so it is stopped at local
    midnight. When restarted with a new clock, it reprocesses its feed from the beginning.

    Raises:
        DayEndedError: the clock's local day has ended.
    """
    query = writer.trigger(processingTime=f"{interval_seconds} seconds").start()
    try:
        if clock is None:
            query.awaitTermination()
        elif not query.awaitTermination(clock.until_midnight.total_seconds()):
            raise DayEndedError(
                f"{clock.today} has ended; start the job again for the new day"
            )
    finally:
        query.stop()


def split_by_arrival_time(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into `num_batches` chronological batches covering equal `loaded_at` intervals."""
    arrival_seconds = F.unix_seconds("loaded_at")
    start, end = (
        seconds or 0
        for seconds in df.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    )
    cutoffs = (start + (end - start) * i // num_batches for i in range(1, num_batches))
    return split_by_arrival(
        df, [datetime.fromtimestamp(cutoff, timezone.utc) for cutoff in cutoffs]
    )


def replay(
    batches: Iterable[DataFrame],
    write_batch: Callable[[DataFrame], None],
    writer: DataStreamWriter,
) -> None:
    """Write each batch in turn, restarting the query from its checkpoint to process it."""
    for batch in batches:
        write_batch(batch)
        run_available_now(writer)
