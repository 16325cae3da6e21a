"""Sort-merge nearest-neighbour join between two DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshade.operators.rows import join_by_station
from gridshade.scratch import materialize


def join_neighbours(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sort_values: tuple[Column, Column],
    reach: int,
) -> DataFrame:
    """Join each left row to up to `reach` right rows below its value and `reach` at or above, per key.

    Both sides are sorted together to count the right rows preceding each left row, and neighbours
    are then joined by position. The cost is that of a sort, however many rows share a key, and
    range partitioning splits a skewed key across several tasks.

    Args:
        sort_values: the left and right sort expressions; must not be null.
    """
    left_value, right_value = sort_values
    combined = left.select(
        *keys, left_value.alias("value"), F.struct(left.columns).alias("row")
    ).unionByName(
        right.select(
            *keys, right_value.alias("value"), F.struct(right.columns).alias("other")
        ),
        allowMissingColumns=True,
    )
    partitioned = combined.repartitionByRange(*keys, "value").withColumn(
        "range", F.spark_partition_id()
    )
    numbered = materialize(
        _with_running_count(materialize(partitioned, "ranges"), keys), "merged"
    )

    is_right = F.col("other").isNotNull()
    position = F.col("number")
    neighbour_position = F.explode(
        F.sequence(F.greatest(position - reach + 1, F.lit(1)), position + reach)
    )
    pairs = join_by_station(
        numbered.where(~is_right).select(
            *keys, "row", neighbour_position.alias("number")
        ),
        numbered.where(is_right).select(*keys, "other", "number"),
        [*keys, "number"],
    )
    return pairs.select(
        "row.*", *(f"other.{name}" for name in right.columns if name not in keys)
    )


def _with_running_count(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `number`, the inclusive running count of right rows per key across range partitions."""
    right_count = F.count("other")
    partition_keys = [*keys, "range"]
    running_total = F.sum("others").over(Window.partitionBy(*keys).orderBy("range"))
    offsets = partitioned.groupBy(partition_keys).agg(right_count.alias("others"))
    offsets = offsets.select(
        *partition_keys, (running_total - F.col("others")).alias("offset")
    )
    window = (
        Window.partitionBy(partition_keys)
        .orderBy("value", F.col("other").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, partition_keys).withColumn(
        "number", F.col("offset") + right_count.over(window)
    )
