"""A Bloom filter of bounded size, to drop rows before a join shuffles them.

Spark's runtime Bloom filters cover only single columns, which doesn't help when every station and
every date appears in some baseline. This filter uses the full composite key. It is a split-block
filter: a key sets one bit in each word of one block. Blocks are stored as rows, so the filter is
built with a distributed aggregation, and probing is a lookup in generated code that preserves the
partitioning of the probe side.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The false positive rate is 1 in 300 at 16 bits per key, 1 in 35 at 8, and 1 in 6 at 4.
BITS_PER_KEY = 16
MAX_BYTES = 64 << 20

_WORDS = [f"bloom_word_{i}" for i in range(4)]
_BLOCK_BYTES = 8 * len(_WORDS)
_BIT_INDEX_WIDTH = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on `keys` with `size` blocks, of which only the non-empty ones are stored."""

    keys: StructType
    size: int
    blocks: DataFrame

    @staticmethod
    def of(
        df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BYTES
    ) -> "BloomFilter":
        """Build a filter from the keys in `df`, which is counted first and should be materialized.

        Having more keys than fit in `max_bytes` only increases the false positive rate.
        """
        target_bytes = min(df.count() * BITS_PER_KEY / 8, max_bytes)
        num_blocks = max(math.ceil(target_bytes / _BLOCK_BYTES), 1)
        blocks = (
            _with_bloom_hash(df, keys, num_blocks)
            .groupBy("bloom_block")
            .agg(*(F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()))
        )
        return BloomFilter(df.select(*keys).schema, num_blocks, blocks)

    def sieve(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in the filter, plus any false positives."""
        # Cast to the filter's key types, as equal numbers of different widths hash differently.
        keys = [F.col(key.name).try_cast(key.dataType) for key in self.keys]
        all_bits_set = reduce(
            and_,
            (F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()),
        )
        probed = _with_bloom_hash(df, keys, self.size).join(
            F.broadcast(self.blocks), "bloom_block"
        )
        return probed.where(all_bits_set).select(df.columns)


def _with_bloom_hash(
    df: DataFrame, keys: Sequence[Column | str], num_blocks: int
) -> DataFrame:
    high_bits = F.shiftrightunsigned("bloom_hash", _BIT_INDEX_WIDTH * len(_WORDS))
    hashed = df.withColumn("bloom_hash", F.xxhash64(*keys))
    return hashed.withColumn("bloom_block", high_bits % num_blocks)


def _bit_masks() -> dict[str, Column]:
    """Return the single-bit mask derived from `bloom_hash` for each word of a block."""
    return {
        word: F.expr(f"shiftleft(1L, int(bloom_hash >> {_BIT_INDEX_WIDTH * i} & 63))")
        for i, word in enumerate(_WORDS)
    }
