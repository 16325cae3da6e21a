"""Ingest daily CSV files from an input directory into a history table, exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from gridshade.schemas import LONG
from gridshade.scratch import write_through
from gridshade.sources import daily_files
from gridshade.sources.partitioned import PartitionedTable
from gridshade.sources.storage import Storage


class DailyFileStream:
    """Appends valid lines to `history` and invalid lines to `quarantine`, both under `folder`.

    Both tables are partitioned by `batch_id`. A retried batch overwrites its own partition, so
    duplicate lines are preserved but no file is ingested twice. Files must arrive atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.history = _open_batch_partitioned_table(
            spark, f"{folder}/history", daily_files.VALID_LINES
        )
        self.quarantine = _open_batch_partitioned_table(
            spark, f"{folder}/quarantine", daily_files.INVALID_LINES
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._last_batch = f"{folder}/last_batch"

    def writer(self, input_dir: str) -> DataStreamWriter:
        """Build the stream writer that ingests files from `input_dir` recursively."""
        Storage(self.spark, input_dir).make_folder(input_dir)
        raw_lines = self.spark.readStream.option("recursiveFileLookup", True).text(
            input_dir
        )
        append_batch = partial(self._append, input_dir)
        writer = daily_files.add_file_metadata(raw_lines).writeStream.foreachBatch(
            append_batch
        )
        return writer.option("checkpointLocation", self._checkpoint)

    def _append(self, input_dir: str, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = write_through(
            daily_files.validate_scanned_lines(batch_df, input_dir), self._last_batch
        )
        valid_df = daily_files.get_valid_lines(validated_df)
        invalid_df = daily_files.get_invalid_lines(validated_df)
        valid_df.drop("cache_date").write.parquet(
            self.history.folder_of(batch_id), "overwrite"
        )
        invalid_df.write.parquet(self.quarantine.folder_of(batch_id), "overwrite")


def _open_batch_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    schema_with_batch_id = StructType([*schema, StructField("batch_id", LONG)])
    return PartitionedTable(spark, path, schema_with_batch_id, "batch_id")
