"""Store token ids as Parquet list columns, optimized for selective reads.

A store is a directory containing `tokens/`, data files in ascending `doc_id` order, and
`manifest/`, which is written last and records each file's start offset in the global token stream.
Row groups and pages are sized by token volume, and every file has page indexes. Reading a few
documents decodes only a few pages, and reading only lengths or offsets decodes no tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshade.llm import tasks
from gridshade.llm.corpus import empty_if_null
from gridshade.llm.files import atomic_file, open_file, require_empty_dir
from gridshade.llm.tasks import Batches
from gridshade.llm.token_encoder import encoder_for
from gridshade.llm.word_arrays import start_offsets
from gridshade.sources.storage import Storage

_NUMERIC_COLUMNS = ("doc_id", "n_tokens", "file", "offset")
_FILE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
        ("token_ids", pa.list_(pa.int32())),
    ]
)
_SPARK_SCHEMA = (
    "doc_id long, n_tokens long, file long, offset long, token_ids array<int>"
)
_TOKEN_LEAF = "token_ids.list.element"
# A file id is the partition id followed by this many bits for the file's index in the partition.
_FILE_BITS = 20
_MAX_BROADCAST_FILES = 4_000_000


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout options for token files.

    Attributes:
        encoding: "dictionary" suits text, whose ids are low-cardinality and unordered; "delta"
            needs no dictionary page, which makes single-document reads cheaper.
        row_group_tokens: a row group is closed after the document that reaches this token count.
        file_row_groups: row groups per file.
        page_bytes: data page size. A page is the smallest unit a selective read decodes.
        page_documents: maximum documents per page, which keeps the `doc_id` index fine-grained.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_tokens: int = 2_000_000
    file_row_groups: int = 128
    page_bytes: int = 128 << 10
    page_documents: int = 128

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError('encoding must be "dictionary" or "delta"')
        if min(self.row_group_tokens, self.file_row_groups, self.page_documents) < 1:
            raise ValueError("row groups, files and pages must hold something")

    def writer(self, stream: pa.NativeFile) -> pq.ParquetWriter:
        """Create a Parquet writer for one token file."""
        dictionary_columns = [_TOKEN_LEAF] if self.encoding == "dictionary" else []
        delta_columns = {*_NUMERIC_COLUMNS, _TOKEN_LEAF}.difference(dictionary_columns)
        return pq.ParquetWriter(
            stream,
            _FILE_SCHEMA,
            compression="zstd",
            use_dictionary=dictionary_columns or False,
            column_encoding=dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
            data_page_size=self.page_bytes,
            max_rows_per_page=self.page_documents,
            write_page_index=True,
            write_page_checksum=True,
            sorting_columns=[pq.SortingColumn(0, nulls_first=True)],
        )


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store in `folder`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per file: `file`, `name`, `n_documents`, `n_tokens` and `start`."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `token_ids` per document.

        Filters on `doc_id` and column pruning are pushed down to the Parquet scan.
        """
        file_offsets = self.manifest().select("file", "start")
        if file_offsets.count() <= _MAX_BROADCAST_FILES:
            file_offsets = F.broadcast(file_offsets)
        return self._placed(self._read(f"{self.folder}/tokens"), file_offsets)

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return documents sliced to token range `[start, end)`, reading only overlapping files."""
        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        files = self.manifest().filter(overlaps & F.lit(start < end))
        paths = [
            f"{self.folder}/tokens/{row.name}" for row in files.select("name").collect()
        ]
        first = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - first
        ids = F.slice(
            "token_ids", (first - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return (
            self._placed(self._read(*paths), files.select("file", "start"))
            .filter(overlaps)
            .withColumns({"start": first, "n_tokens": length, "token_ids": ids})
        )

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(_SPARK_SCHEMA).parquet(*paths)

    @staticmethod
    def _placed(df: DataFrame, file_offsets: DataFrame) -> DataFrame:
        start = (F.col("start") + F.col("offset")).alias("start")
        return df.join(file_offsets, "file").select(
            "doc_id", start, "n_tokens", "token_ids"
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> TokenStore:
    """Tokenize each text in full, append `end_id`, and write the ids to an empty shared directory.

    Rows are not deduplicated, so documents repeated in a data mix stay repeated. Rows with the same
    `doc_id` are adjacent and ordered by text hash, and null ids sort first. A null or empty text
    produces only `end_id`. Other columns are ignored. Empty input produces an empty store.

    Task retries are idempotent: they write the same files under the same names.
    """
    require_empty_dir(folder)
    spark = docs.sparkSession
    with open_file(tokenizer_file) as source:
        definition = spark.sparkContext.broadcast(source.read().decode())
    Storage(spark, folder).make_folder(f"{folder}/tokens")

    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), empty_if_null("text").alias("text"))
        # The source partition id lets range partitioning split large runs of identical rows.
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
    )
    write = partial(_write_files, f"{folder}/tokens", definition, end_id, layout)
    files = tasks.map_batches(
        sorted_docs, write, "file long, name string, n_documents long, n_tokens long"
    )
    _with_start_offsets(tasks.write_down(files, "token-files")).write.parquet(
        f"{folder}/manifest"
    )
    definition.unpersist()
    return TokenStore(spark, folder)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's global `start` offset using a two-level prefix sum.

    This way the single-task window sees only one subtotal per 1,024 partitions.
    """
    tokens = F.col("n_tokens")
    files = files.withColumn("stretch", F.shiftright("file", _FILE_BITS + 10))
    bucket_offsets = (
        files.groupBy("stretch")
        .agg(F.sum(tokens).alias("n_tokens"))
        .select(
            "stretch",
            (F.sum(tokens).over(Window.orderBy("stretch")) - tokens).alias("start"),
        )
    )
    offset = F.sum(tokens).over(Window.partitionBy("stretch").orderBy("file")) - tokens
    manifest = files.join(bucket_offsets, "stretch").withColumn(
        "start", F.col("start") + offset
    )
    return manifest.drop("stretch")


def _write_files(
    folder: str,
    definition: Broadcast,
    end_id: int,
    layout: TokenLayout,
    batches: Batches,
) -> Batches:
    row_groups = _iter_row_groups(
        _encode_batches(definition, end_id, batches), layout.row_group_tokens
    )
    file_ids = count(TaskContext.get().partitionId() << _FILE_BITS)
    for first_group in row_groups:
        file_id = next(file_ids)
        name = f"tokens-{file_id:016d}.parquet"
        n_docs = 0
        n_tokens = 0
        with atomic_file(f"{folder}/{name}") as stream, layout.writer(stream) as writer:
            for group in chain(
                [first_group], islice(row_groups, layout.file_row_groups - 1)
            ):
                lengths = group["n_tokens"].to_numpy()
                location_columns = [
                    np.full(len(group), file_id),
                    n_tokens + start_offsets(lengths),
                ]
                columns = [
                    group["doc_id"],
                    lengths,
                    *location_columns,
                    group["token_ids"],
                ]
                writer.write_table(pa.table(columns, schema=_FILE_SCHEMA), len(group))
                n_docs, n_tokens = n_docs + len(group), n_tokens + int(lengths.sum())
        yield pa.record_batch(
            {
                "file": [file_id],
                "name": [name],
                "n_documents": [n_docs],
                "n_tokens": [n_tokens],
            }
        )


def _encode_batches(definition: Broadcast, end_id: int, batches: Batches) -> Batches:
    for block in tasks.text_blocks(batches, size=2 * tasks.TEXT_BLOCK_BYTES):
        ids, lengths = encoder_for(definition.value).encode(block["text"])
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        id_lists = pa.ListArray.from_arrays(
            np.append(start_offsets(lengths + 1), len(ids)), ids
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_tokens": lengths + 1, "token_ids": id_lists}
        )


def _iter_row_groups(documents: Batches, target_tokens: int) -> Iterator[pa.Table]:
    buffer, remaining = [], target_tokens
    for batch in documents:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, len(batch)
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cumulative_tokens[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], target_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)
