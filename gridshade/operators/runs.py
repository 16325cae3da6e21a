"""Pack nearby rows with the same keys into a run: a single row of arrays.

Joining or shuffling runs hashes, sorts and writes each key once per run instead of once per row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gridshade.schemas import table_schema
from gridshade.scratch import materialize
from gridshade.session import preferring

# A run of days stays within one period of this length, counted from the Unix epoch.
DAYS_PER_PERIOD = 128

_UNLIMITED_BATCH_BYTES = 2**31 - 1


def pack_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack nearby rows with equal `keys` into one row, collecting each other column into an array.

    Rows are grouped one Arrow batch at a time, so a key may have several runs. The result is
    correct for any row order, but packing only helps if the rows are clustered by key.
    """
    keys, value_cols = list(keys), [name for name in df.columns if name not in keys]

    # Defined locally so that it is pickled by value and executors don't need this package installed.
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indexed = (
                pa.table(batch)
                .select(keys)
                .append_column("_row", [np.arange(len(batch))])
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            ordered, offsets = batch.take(row_indices.values), row_indices.offsets
            key_arrays = [ordered[key].take(offsets[:-1]) for key in keys]
            value_arrays = [
                pa.ListArray.from_arrays(offsets, ordered[name]) for name in value_cols
            ]
            yield pa.record_batch([*key_arrays, *value_arrays], [*keys, *value_cols])

    return df.mapInArrow(pack_batches, _schema_of_runs(df, keys, value_cols))


def latest_in_runs(
    df: DataFrame, keys: Sequence[str], date_col: str, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key and day, packed into one run per key and period.

    The latest row is the greatest by `precedence`, with nulls lowest. A key's rows must be in one
    partition, and neither `keys` nor `date_col` may be null. Spark sorts by a single hash, which
    needs no comparisons, and a task holds one batch and one key in memory at a time.
    """
    keys, value_cols, period_length = (
        list(keys),
        [date_col, *precedence],
        DAYS_PER_PERIOD,
    )
    sort_keys = [(name, "ascending") for name in ["key_hash", *keys, *value_cols]]

    def rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            hashes = batch["key_hash"].to_numpy()
            if last_key_start := np.searchsorted(hashes, hashes[-1]):
                yield pa.concat_batches([*buffered, batch.slice(0, last_key_start)])
                buffered = []
            buffered.append(batch.slice(last_key_start))
        if buffered:
            yield pa.concat_batches(buffered)

    def find_group_ends(*columns: pa.Array) -> np.ndarray:
        changes = [
            pc.not_equal(column[1:], column[:-1]).to_numpy(False) for column in columns
        ]
        return np.flatnonzero(np.append(np.any(changes, axis=0), True))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches):
            ordered = batch.sort_by(sort_keys, null_placement="at_start")
            latest = ordered.take(
                find_group_ends(*ordered.select([*keys, date_col]).columns)
            )
            periods = pa.array(
                latest[date_col].cast(pa.int32()).to_numpy() // period_length
            )
            run_ends = find_group_ends(*latest.select(keys).columns, periods)
            offsets = pa.array(np.append(0, run_ends + 1), pa.int32())
            key_arrays = [latest[key].take(run_ends) for key in keys]
            value_arrays = [
                pa.ListArray.from_arrays(offsets, latest[name]) for name in value_cols
            ]
            yield pa.record_batch([*key_arrays, *value_arrays], [*keys, *value_cols])

    hashed = df.select(F.hash(*keys).alias("key_hash"), *keys, *value_cols)
    schema = _schema_of_runs(df, keys, value_cols)
    return hashed.sortWithinPartitions("key_hash").mapInArrow(pack_batches, schema)


def unpacked(runs: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Reverse `pack_runs` by exploding the `value_cols` arrays and repeating the other columns."""
    # Runs are never empty, but an inner explode would still push a non-empty filter below any
    # shuffle of the runs and prevent other consumers from reusing that shuffle.
    exploded = runs.select(
        "*", F.posexplode_outer(value_cols[0]).alias("place_in_run", "first_value")
    )
    elements = {name: F.get(name, "place_in_run") for name in value_cols}
    return exploded.withColumns(elements).select(runs.columns)


def materialize_from_runs(df: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, for a DataFrame whose plan packs narrow rows into runs.

    The row limit already keeps Arrow batches small, so Spark can skip the per-row byte size check.
    """
    with preferring(
        df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        _UNLIMITED_BATCH_BYTES,
    ):
        return materialize(df, label)


def _schema_of_runs(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> StructType:
    return table_schema(
        **{name: df.schema[name].dataType for name in keys},
        **{name: ArrayType(df.schema[name].dataType) for name in value_cols},
    )
