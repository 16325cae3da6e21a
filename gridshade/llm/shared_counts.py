"""Exchange counts between language model shards before smoothing.

Each shard has complete counts for its own n-grams. It lacks the follower counts of contexts that
end in a split word, and the counts of the rare words that end its bigrams. These are sent only to
the shards that use them, so nothing that grows with the corpus is broadcast. The counts of counts,
from which all shards derive the same discounts, are just eight values.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.llm import packets, tasks
from gridshade.llm.lexicon import Lexicon
from gridshade.llm.ngram_trie import (
    SortedKeyTable,
    TrieNodes,
    SharedCounts,
    pack_pair_keys,
    count_followers,
)
from gridshade.llm.tasks import Batches
from gridshade.llm.word_arrays import concat_ranges

SCHEMA = f"{packets.PACKET_SCHEMA}, kind int, counts_of_counts array<long>"

_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "packet": pa.binary(),
        "kind": pa.int32(),
        "counts_of_counts": pa.list_(pa.int64()),
    }
)
_ROOTS, _PAIRS, _RARE_WORDS = _KINDS = range(3)
_COUNT_TYPES = (np.uint32, np.uint32, np.uint32, np.int64)
_VALUE_TYPES = (_COUNT_TYPES, _COUNT_TYPES, (np.int64,))


def offer(lexicon: Lexicon, shard: int, nodes: TrieNodes) -> Batches:
    """Yield one shard's partial split-context counts, rare-word counts and counts of counts."""
    words = lexicon.word_of(nodes.roots)
    is_split = lexicon.parts(nodes.roots) > 1
    root_followers = count_followers(nodes.bigram_counts, nodes.bigram_root, len(words))
    pair_followers = count_followers(
        nodes.trigram_counts, nodes.trigram_pair, len(nodes.pair_root)
    )
    first_words = nodes.pair_label.astype(np.uint64)
    second_words = words[nodes.pair_root]
    pair_keys = pack_pair_keys(first_words, second_words)
    owner_shards = lexicon.shard_of(lexicon.part_of(first_words, second_words))

    for kind, mask, shards, keys, follower_counts in (
        (_ROOTS, is_split, lexicon.shard_of(words), words, root_followers),
        (_PAIRS, is_split[nodes.pair_root], owner_shards, pair_keys, pair_followers),
    ):
        source_shards = np.full(mask.sum(), shard, np.uint32)
        yield _pack(
            kind, shards[mask], keys[mask], follower_counts[:, mask], source_shards
        )

    # Skip words with a single predecessor, since their count equals that bigram's count.
    counts = nodes.root_counts[nodes.pair_root]
    mask = ~lexicon.is_common(second_words) & (counts > pair_followers[-1])
    yield _pack(_RARE_WORDS, owner_shards[mask], pair_keys[mask], counts[None, mask])

    histogram_row = {"counts_of_counts": nodes.counts_of_counts().ravel().tolist()}
    yield pa.RecordBatch.from_pylist([histogram_row], _ARROW_SCHEMA)


def counts_of_counts(shard_counts_df: DataFrame) -> np.ndarray:
    """Sum `TrieNodes.counts_of_counts` across all shards."""
    totals_df = shard_counts_df.agg(
        *(F.sum(F.col("counts_of_counts")[i]) for i in range(8))
    )
    return np.array(totals_df.first()).reshape(2, 4)


def aggregate_counts(shard_counts_df: DataFrame, lexicon_path: str) -> DataFrame:
    """Aggregate per-shard counts into corpus totals, keyed by the shards that need them."""
    partials_df = shard_counts_df.filter(F.col("kind").isin(_ROOTS, _PAIRS))
    totals_df = tasks.map_groups(
        partials_df,
        ["kind", "shard"],
        partial(_build_count_responses, lexicon_path),
        SCHEMA,
    )
    return totals_df.unionByName(shard_counts_df.filter(F.col("kind") == _RARE_WORDS))


def read_shard_counts(batches: Batches) -> SharedCounts:
    """Unpack the output of `aggregate_counts` for one shard into lookup tables."""
    batches, tables = list(batches), []
    for kind in _KINDS:
        kind_batches = (
            batch.filter(pc.equal(batch["kind"], kind)) for batch in batches
        )
        keys, *values = _unpack(kind_batches, (np.uint64, *_VALUE_TYPES[kind]))
        order = np.argsort(keys)
        tables.append(
            SortedKeyTable(keys[order], np.array([column[order] for column in values]))
        )
    return SharedCounts(*tables)


def _build_count_responses(
    lexicon_path: str, key: tuple[int, int], batches: Batches
) -> Batches:
    kind, shard = key
    keys, *partial_counts, source_shards = _unpack(
        batches, (np.uint64, *_COUNT_TYPES, np.uint32)
    )
    keys, context_idx = np.unique(keys, return_inverse=True)
    totals = np.array([np.bincount(context_idx, counts) for counts in partial_counts])
    if kind == _ROOTS:
        # Send to every part: even one with no followers in training must serve the back-off weight.
        lexicon = Lexicon.load(lexicon_path)
        num_parts = lexicon.parts(keys).astype(np.int64)
        part_ids = concat_ranges(keys.astype(np.int64), num_parts).astype(np.uint64)
        yield _pack(
            kind,
            lexicon.shard_of(part_ids),
            part_ids,
            np.repeat(totals, num_parts, axis=1),
        )
    else:
        # Pairs are grouped by the shard that owns them as bigrams. That shard stores their
        # weights, so it needs the totals too.
        shards = np.concatenate([source_shards, np.full(len(keys), shard, np.uint32)])
        context_idx = np.concatenate([context_idx, np.arange(len(keys))])
        yield _pack(kind, shards, keys[context_idx], totals[:, context_idx])


def _pack(
    kind: int,
    shards: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    *extra_columns: np.ndarray,
) -> pa.RecordBatch:
    packed = packets.pack(
        shards,
        keys,
        *map(np.ndarray.astype, values, _VALUE_TYPES[kind]),
        *extra_columns,
    )
    kinds = pa.array(np.full(len(packed), kind, np.int32))
    null_counts = pa.nulls(len(packed), pa.list_(pa.int64()))
    return pa.record_batch([*packed.columns, kinds, null_counts], schema=_ARROW_SCHEMA)


def _unpack(batches: Batches, dtypes: tuple[type, ...]) -> list[np.ndarray]:
    empty_columns = [np.empty(0, dtype) for dtype in dtypes]
    unpacked = (packets.unpack(batch, dtypes) for batch in filter(len, batches))
    return [
        np.concatenate(column) for column in zip(empty_columns, *unpacked, strict=True)
    ]
