"""General DataFrame operations with no built-in Spark equivalent."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridshade.functions.values import all_not_null, zero_if_null
from gridshade.operators.runs import DAYS_PER_PERIOD, pack_runs, unpacked
from gridshade.schemas import STATION_DATE_KEYS

# Sorting or aggregating this many rows takes a few hundred megabytes at most.
ROWS_PER_TASK = 500_000
# Up to this many partitions, Spark writes shuffle output directly without buffering rows.
_UNBUFFERED_TASKS = 200
_KEY_SLOTS = 1024
# Maximum fraction of a task that a group of co-located rows may take up.
_NEAR_SHARE = 0.25

_COPIES_PER_CHUNK = 4096

# The sketch's relative rank error is 1/accuracy; the band is ten times as wide.
_SKETCH_ACCURACY = 100_000
_MEDIAN_BAND = [0.5 - 10 / _SKETCH_ACCURACY, 0.5 + 10 / _SKETCH_ACCURACY]
# By default, Spark buffers a window partition of up to this many rows in a plain array.
_MAX_RANKED_ROWS = 4096
_GROUP_SLOTS = 1 << 16


def with_computed_once(df: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however often they are referenced.

    The optimizer inlines a regular column's expression into every filter on it. A generator acts
    as an optimization barrier, and this one yields exactly one row.
    """
    values_struct = F.struct(*(value.alias(name) for name, value in values.items()))
    return df.select("*", F.inline(F.array(values_struct)))


def repartition_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    in_ranges: bool = False,
    near: Sequence[str] = (),
) -> DataFrame:
    """Repartition by `keys`, so that groupings which include them need no further shuffle.

    When keys rarely repeat, map-side aggregation saves nothing but makes a task sort or hash a
    whole file. Only skewed keys are therefore combined up front, by `pre_aggregate`, which must
    preserve the columns. A scan of the keys detects skew and determines the partition count, which
    exceeds 200 only if `spark.sql.shuffle.partitions` allows. `in_ranges` selects range
    partitioning instead of hash partitioning.

    `near` is a subset of the keys, such as the station. Rows that share them are co-located for
    much better compression, unless they would overload a task. The shuffle is then by `near` and a
    new salt column, `spread`, which downstream groupings must include.
    """
    spark = df.sparkSession
    key_bucket = _hash_bucket(keys)
    bucket_sizes = dict(df.groupBy(_hash_bucket(near or keys)).count().collect())
    row_count = sum(bucket_sizes.values())
    skew_threshold = ROWS_PER_TASK + 2 * row_count / _KEY_SLOTS
    skewed = [bucket for bucket, size in bucket_sizes.items() if size > skew_threshold]
    if skewed and near:
        candidate_sizes = (
            df.where(_hash_bucket(near).isin(skewed))
            .groupBy(key_bucket)
            .count()
            .collect()
        )
        skewed = [bucket for bucket, size in candidate_sizes if size > skew_threshold]
    if skewed:
        df = df.where(~key_bucket.isin(skewed)).unionByName(
            pre_aggregate(df.where(key_bucket.isin(skewed)))
        )

    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _UNBUFFERED_TASKS
    )
    target_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_partitions, max_partitions)
    if near:
        salt_threshold = (
            row_count / _KEY_SLOTS + _NEAR_SHARE * row_count / num_partitions
        )
        salted_buckets = [
            bucket for bucket, size in bucket_sizes.items() if size > salt_threshold
        ]
        df = df.withColumn(
            "spread",
            F.when(_hash_bucket(near).isin(salted_buckets), key_bucket).otherwise(0),
        )
        keys = [*near, "spread"]
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return (
        repartition(num_partitions, *keys)
        if row_count > ROWS_PER_TASK
        else repartition(*keys)
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_SLOTS))


def join_preserving_partitioning(
    df: DataFrame, figures: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join without reshuffling `df` if it is already partitioned by `keys`.

    If `figures` was just grouped by the same keys, a plain join would reuse that partitioning and
    reshuffle `df` to match it.
    """
    return df.join(_hide_partitioning(figures, keys[0]), list(keys), how)


def join_by_station(
    df: DataFrame, figures: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a station's many rows to its few `figures` rows so that Spark can split a skewed station.

    Adaptive query execution splits a skewed join only if each side reads directly from its own
    shuffle and nothing downstream relies on the join's partitioning. Aggregating `figures` by the
    same keys just before the join, or grouping by them afterwards, would prevent that.
    """
    # Any single key works; filters on the others, such as dates, are still pushed down to the scans.
    key = "station_code" if "station_code" in keys else keys[0]
    return _hide_partitioning(
        df.join(_hide_partitioning(figures, key), list(keys), how), key
    )


def pack_by_period(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack dated rows by `keys` and period using `pack_runs`, unless they are already packed."""
    if isinstance(df.schema["report_date"].dataType, ArrayType):
        return df
    return pack_runs(
        df.select("*", _period(F.col("report_date"))), [*keys, "period"]
    ).drop("period")


def join_by_station_day(
    df: DataFrame, figures: DataFrame, how: str = "inner", unpack: Sequence[str] = ()
) -> DataFrame:
    """Inner or left join to `figures`, which must have one row per station and date.

    Each row looks up its date in a per-station map. Rows are neither sorted nor partitioned by
    date, so an inverter's adjacent days stay adjacent: they compress well in the shuffle, and a
    grouping by inverter partially aggregates them before the next one.

    If `df` comes from `pack_by_period`, `unpack` names its array columns. The rows are shuffled
    packed and then exploded to one row per date.
    """
    if how not in ("inner", "left"):
        raise ValueError('how must be "inner" or "left"')
    value_cols = figures.drop(*STATION_DATE_KEYS).columns
    day = F.col("report_date")
    entries = F.collect_list(F.struct("report_date", F.struct(*value_cols)))
    date_maps = (
        figures.where(all_not_null(*STATION_DATE_KEYS))
        .select("*", _period(day))
        .repartition("station_code", "period")
        .groupBy("station_code", "period")
        .agg(F.map_from_entries(entries).alias("calendar"))
        .hint("shuffle_hash")
    )
    with_period = df.select("*", _period(day[0] if unpack else day))
    joined = join_by_station(with_period, date_maps, ["station_code", "period"], how)
    if unpack:
        joined = unpacked(joined, unpack)
    entry = F.try_element_at("calendar", day)
    return (joined if how == "left" else joined.where(entry.isNotNull())).select(
        *STATION_DATE_KEYS,
        *df.drop(*STATION_DATE_KEYS).columns,
        *(entry[name].alias(name) for name in value_cols),
    )


def _period(day: Column) -> Column:
    # A nullable join key would add a filter to the scan and prevent other consumers of the same
    # rows from reusing the shuffle.
    return zero_if_null(F.floor(F.unix_date(day) / DAYS_PER_PERIOD)).alias("period")


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Hide the partitioning by `key` from the planner without changing or moving any rows."""
    renamed = df.withColumnRenamed(key, "placed_by")
    return with_computed_once(renamed, **{key: F.col("placed_by")}).select(df.columns)


def assert_values_in(df: DataFrame, name: str, values: Iterable[object]) -> DataFrame:
    """Return the same rows with a lazy check that fails if column `name` is not in `values`."""
    is_allowed = F.col(name).cast("string").isin([str(value) for value in values])
    error = F.raise_error(f"a row's {name} is not among those being replaced")
    return df.withColumn(name, F.when(is_allowed, F.col(name)).otherwise(error))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times (at least 1), exploding in chunks to bound array size."""
    copies = F.col("copies")
    chunk_starts = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(copies - F.col("chunk_start"), F.lit(_COPIES_PER_CHUNK))
    return (
        df.withColumn("chunk_start", F.explode(chunk_starts))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop("copies", "chunk_start", "copy")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str, many_groups: bool = False
) -> DataFrame:
    """Compute the exact median of `value` per group, for groups too large for one task's memory.

    Spark's exact median keeps a count per distinct value. A quantile sketch first finds a narrow
    band containing the middle values. Clamping all other values to the band preserves the median
    and leaves only the values inside it to count. `df` is read twice.

    Set `many_groups` if most groups are small, such as one per station and day. Their sketches
    would be as large as the data, so they are sorted instead. An eager scan finds the values of
    the first key whose groups are large on average, and only those are sketched.
    """
    non_null = df.where(all_not_null(*keys, value)).select(*keys, value)
    if not many_groups:
        return _median_by_sketch(non_null, keys, value, name)
    bucket = F.pmod(F.xxhash64(keys[0]), F.lit(_GROUP_SLOTS))
    group_count = F.approx_count_distinct(F.xxhash64(*keys), rsd=0.2)
    size_flags = non_null.groupBy(keys[0]).agg(
        (F.count("*") > group_count * _MAX_RANKED_ROWS).alias("is_large")
    )
    large_buckets = [
        row[0]
        for row in size_flags.where("is_large").select(bucket).distinct().collect()
    ]
    if not large_buckets:
        return _median_by_rank(non_null, keys, value, name)
    small_medians = _median_by_rank(
        non_null.where(~bucket.isin(large_buckets)), keys, value, name
    )
    return small_medians.unionByName(
        _median_by_sketch(non_null.where(bucket.isin(large_buckets)), keys, value, name)
    )


def _median_by_sketch(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    bands = df.groupBy(*keys).agg(
        F.percentile_approx(value, _MEDIAN_BAND, _SKETCH_ACCURACY).alias("band")
    )
    clamped = F.greatest(F.col("band")[0], F.least(F.col(value), F.col("band")[1]))
    return (
        join_by_station(df, bands, keys)
        .groupBy(*keys)
        .agg(F.median(clamped).alias(name))
    )


def _median_by_rank(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    # Spark sorts fastest when the leading sort column distinguishes the groups.
    ordered_window = Window.partitionBy("key_hash", *keys).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distance_from_middle = F.abs(
        F.row_number().over(ordered_window) - (F.count("*").over(full_window) + 1) / 2
    )
    return (
        df.repartition(*keys)
        .withColumn("key_hash", F.xxhash64(*keys))
        .withColumn("is_middle", distance_from_middle < 1)
        .where("is_middle")
        .groupBy(*keys)
        .agg((F.min(value) / 2 + F.max(value) / 2).alias(name))
    )
