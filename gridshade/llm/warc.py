"""Archive pages as dictionary-compressed WARC files, and read them back.

An archive is a directory containing `warc/`, the `.warc.zst` files, and `index/`, a table of each
record's file, offset and length. The index is committed last and is the source of truth for which
files belong to the archive, so orphan files from failed or retried tasks are never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridshade.llm import tasks, warc_records
from gridshade.llm.corpus import deduplicate_by_id, empty_if_null
from gridshade.llm.files import atomic_file, open_file, require_empty_dir
from gridshade.llm.tasks import Batches
from gridshade.llm.warc_records import ArchiveWriter, Capture, Record

_INDEX_BATCH_ROWS = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "target_uri": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Storage and compression options for WARC files.

    Attributes:
        min_revisit_bytes: minimum payload size to deduplicate; smaller ones are stored in full.
        file_bytes: target file size. A file is closed after the record that reaches it.
        level: Zstandard compression level.
        dictionary_bytes: maximum size of the compression dictionary.
        sample_records, sample_record_bytes: maximum number of records (sampled by id hash) and
            maximum payload bytes per record used to train the dictionary.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 256 << 20
    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_record_bytes: int = 32 << 10


@dataclass(frozen=True)
class Archive:
    """Reader for the WARC archive in `folder`."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per page: `page_id`, `file`, and its frame's `offset` and `length`."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def records(self, payloads: bool = True) -> DataFrame:
        """Stream and verify all files. A corrupt or truncated file raises an error.

        Returns:
            One row per page: `page_id`, `payload_bytes` and `payload_digest` (of the full payload),
            `record_type`, `refers_to` (a revisit's original page), `target_uri` and, if `payloads`
            is set, `payload` (null for a revisit).
        """
        schema = (
            _RECORD_SCHEMA
            if payloads
            else _RECORD_SCHEMA.remove(len(_RECORD_SCHEMA) - 1)
        )
        files = self.index().groupBy("file").count()
        partitioned_files = files.repartition(max(files.count(), 1), "file")
        read = partial(_read_files, f"{self.folder}/warc", schema)
        return tasks.map_batches(partitioned_files, read, from_arrow_schema(schema))

    def fetch(self, page_id: int) -> bytes:
        """Return one page's payload, resolving a revisit to its original record."""
        location = self.index().filter(F.col("page_id") == page_id).first()
        if location is None:
            raise KeyError(page_id)
        with open_file(f"{self.folder}/warc/{location.file}") as stream:
            record = next(warc_records.read_records(stream, location.offset))
        original_id = record.fields.get("Refers-To-Page-ID")
        return record.payload if original_id is None else self.fetch(int(original_id))


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> Archive:
    """Write one record per page to an empty shared directory, with UTF-8 `html` as the payload.

    Among pages with identical payloads, the smallest `page_id` gets the response record and the
    rest get revisit records. Null `html` becomes an empty payload, and a null `url` becomes
    `urn:page:<id>`. Rows with a null `page_id` are dropped, and duplicate ids keep the row with the
    greatest `url` and `html`. Pages are never truncated, and other columns are ignored. A
    dictionary is trained even for a single page. Empty input produces an empty archive.
    """
    require_empty_dir(folder)
    spark = pages.sparkSession
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    deduped = deduplicate_by_id(
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            empty_if_null("html").cast("binary").alias("payload"),
        ),
        "page_id",
    )
    revisits = _find_revisits(deduped, layout.min_revisit_bytes)
    write = partial(
        _write_files,
        f"{folder}/warc",
        date,
        _build_dictionary(deduped, date, layout),
        layout,
    )
    index = tasks.map_batches(
        deduped.join(revisits, "page_id", "left"),
        write,
        "page_id long, file string, offset long, length long",
    )
    with tasks.shuffles_freed(spark):
        index.write.parquet(f"{folder}/index")
    return Archive(spark, folder)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` and `original` (id and URL) of each page with a duplicate payload.

    Only digests are shuffled on the skewed key, never payloads. Payloads are compared by SHA-256,
    since SHA-1 collisions can be crafted.
    """
    digests = tasks.write_down(
        pages.filter(F.length("payload") >= min_bytes).select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        ),
        "payload-digests",
    )
    originals = tasks.write_down(
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1"),
        "original-pages",
    )
    duplicates = digests.join(originals, "digest").filter("page_id != original.page_id")
    return tasks.write_down(duplicates.select("page_id", "original"), "revisits")


def _build_dictionary(pages: DataFrame, date: str, layout: ArchiveLayout) -> bytes:
    sample_ids = (
        pages.select("page_id")
        .orderBy(F.xxhash64("page_id"))
        .limit(layout.sample_records)
    )
    truncated = (
        F.substring(name, 1, layout.sample_record_bytes) for name in ("url", "payload")
    )
    sample = pages.join(F.broadcast(sample_ids), "page_id").select(
        "page_id", *truncated
    )
    records = [
        Capture(page_id, url, date).response(bytes(payload)).to_bytes()
        for page_id, url, payload in sorted(sample.collect())
    ]
    return warc_records.train_dictionary(records, layout.dictionary_bytes)


def _write_files(
    folder: str, date: str, dictionary: bytes, layout: ArchiveLayout, batches: Batches
) -> Batches:
    pages = (
        row
        for block in tasks.text_blocks(batches, "payload")
        for row in block.to_pylist()
    )

    def write_pages() -> Iterator[tuple]:
        for first_page in pages:
            name = f"pages-{uuid4().hex}.warc.zst"
            with atomic_file(f"{folder}/{name}") as stream:
                writer = ArchiveWriter(stream, name, date, dictionary, layout.level)
                for page in chain([first_page], pages):
                    yield page["page_id"], name, *writer.write(
                        _page_to_record(page, date)
                    )
                    if stream.tell() >= layout.file_bytes:
                        break

    for index_rows in batched(write_pages(), _INDEX_BATCH_ROWS):
        columns = list(map(list, zip(*index_rows, strict=True)))
        yield pa.record_batch(columns, ["page_id", "file", "offset", "length"])


def _page_to_record(page: dict, date: str) -> Record:
    capture = Capture(page["page_id"], page["url"], date)
    payload = page["payload"]
    if page["original"] is None:
        return capture.response(payload)
    return capture.revisit(Capture(**page["original"], date=date), payload)


def _read_files(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    for file in (row for batch in batches for row in batch.to_pylist()):
        rows = []
        batch_bytes = 0
        remaining = file["count"]
        with open_file(f"{folder}/{file['file']}") as stream:
            for record in warc_records.read_records(stream):
                if "Page-ID" in record.fields:
                    rows.append(_record_to_row(record))
                    batch_bytes, remaining = (
                        batch_bytes + len(record.block),
                        remaining - 1,
                    )
                if batch_bytes >= tasks.TEXT_BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if remaining:
            raise ValueError(
                f"{file['file']} doesn't hold the records that the index lists"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record) -> dict:
    original_id = record.fields.get("Refers-To-Page-ID")
    payload = record.payload if original_id is None else None
    header_digest = record.fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "page_id": int(record.fields["Page-ID"]),
        "payload_bytes": record.announced_length if payload is None else len(payload),
        "payload_digest": (
            header_digest if payload is None else warc_records.sha1_base32(payload)
        ),
        "record_type": record.fields["WARC-Type"],
        "refers_to": None if original_id is None else int(original_id),
        "target_uri": record.fields["WARC-Target-URI"],
        "payload": payload,
    }
