"""Apply Arrow functions to partitions and groups, and materialize intermediate results."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridshade import scratch
from gridshade.llm.files import atomic_file

Batches = Iterable[pa.RecordBatch]
GroupFunction = Callable[[tuple[int, ...], Batches], Batches]

TEXT_BLOCK_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_applications_with_package: set[str] = set()


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow`, shipping this package so executors don't need it installed."""
    _ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def map_groups(
    frame: DataFrame, keys: Sequence[str], function: GroupFunction, schema: str
) -> DataFrame:
    """Group by the integer columns `keys` and stream each group to `function(key, batches)`."""
    return _map_partitioned_groups(frame.repartition(*keys), keys, function, schema)


def map_shards(
    frame: DataFrame, shards: int, function: GroupFunction, schema: str
) -> DataFrame:
    """Like `map_groups` on the `shard` column, but with one partition per shard."""
    return _map_partitioned_groups(
        frame.repartitionById(shards, "shard"), ["shard"], function, schema
    )


def groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple[int, ...], Batches]]:
    """Split a batch stream sorted by the integer columns `keys` into one stream per key."""

    def iter_key_slices() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield tuple(key_values[start].tolist()), batch.slice(start, end - start)

    for key, group in groupby(iter_key_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def text_blocks(
    batches: Batches, column: str = "text", size: int = TEXT_BLOCK_BYTES
) -> Batches:
    """Yield slices of about `size` bytes of text to bound task memory. Texts are never split."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        block_ids = (np.cumsum(lengths) - lengths) // size
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def write_down(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize `frame` to shared scratch storage and delete its shuffle files immediately."""
    with shuffles_freed(frame.sparkSession):
        return scratch.materialize(frame, purpose)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _map_partitioned_groups(
    frame: DataFrame, keys: Sequence[str], function: GroupFunction, schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        return _coalesce_batches(
            out for key, group in groups(batches, keys) for out in function(key, group)
        )

    return map_batches(frame.sortWithinPartitions(*keys), process_partition, schema)


def _coalesce_batches(batches: Batches, min_rows: int = 4096) -> Batches:
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive has already been distributed via `--py-files`.
    if package_dir.is_dir():
        path = f"{scratch.get_checkpoint_folder(spark)}/{package_dir.name}-{uuid4().hex}.zip"
        with atomic_file(path) as stream, zipfile.ZipFile(stream, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        sc.addPyFile(path)
    _applications_with_package.add(sc.applicationId)
