"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Each document is split into blocks that overlap by `window - 1` words, and each block is indexed by
the fingerprints of all its windows. The index provides each block's reference: for every window,
one block from an earlier document that contains it, regardless of how many others do. The block is
then greedily factorized against that reference by comparing the actual words, and long factors
become the spans to remove.

A word is removed if and only if it lies in a window that also occurs in a document with a smaller
`doc_id`. Duplicates within a single document are kept.

Edge cases: a null text is treated as empty; texts are never truncated; rows with a null `doc_id`
are dropped; for duplicate ids, the lexicographically greatest text is used; extra columns are
ignored; empty input gives empty output.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.llm import packets, tasks
from gridshade.llm.corpus import (
    WORD_PATTERN,
    get_document_texts,
    let,
    prefilter_by_keys,
    split_words,
)
from gridshade.llm.relays import ShardRouter
from gridshade.llm.tasks import Batches
from gridshade.llm.word_arrays import (
    Words,
    hash_columns,
    concat_ranges,
    run_start_mask,
    start_offsets,
    window_fingerprints,
)

_ENTRY_TYPES = (np.uint64, np.int64, np.int32)
_TEXT_BYTES_PER_SHARD = 12 << 20
_MIN_SHARDS = 64
_WORD_AND_SPACE = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_windows: int = 128
) -> DataFrame:
    """Remove passages from each document that also appear in an earlier document.

    Args:
        window: the minimum number of consecutive words in a duplicate passage.
        block_windows: the number of windows per block, and so the maximum number of blocks in a
            reference. Affects performance only, not the result.

    Returns:
        One row per document with `doc_id`, `n_words`, `n_removed`, `spans` (disjoint, zero-based
        `[start, end)` ranges of removed words) and `text` (the remaining words, each with its
        trailing whitespace).
    """
    if window < 1 or block_windows < 1:
        raise ValueError("window and block_windows must be at least 1")
    texts = get_document_texts(docs)
    links = tasks.write_down(
        _find_reference_links(texts, window, block_windows), "reference-links"
    )
    blocks = tasks.write_down(
        _get_linked_blocks(texts, links, window, block_windows), "blocks"
    )
    references = (
        links.join(blocks.toDF("ref_id", "ref_block", "words"), ["ref_id", "ref_block"])
        .groupBy("doc_id", "block")
        .agg(F.concat_ws(" \n ", F.collect_list("words")).alias("reference"))
    )
    factors = tasks.map_batches(
        blocks.join(references, ["doc_id", "block"]),
        partial(_parse_blocks, window, block_windows),
        "doc_id long, start long, end long",
    )
    spans = factors.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("factors")
    )
    return tasks.map_batches(
        texts.join(tasks.write_down(spans, "factors"), "doc_id", "left"),
        _cut_spans,
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, text string",
    )


def find_long_factors(
    block: bytes, reference: bytes, window: int
) -> Iterator[tuple[int, int]]:
    """Yield the greedy factors of at least `window` words, as word ranges within `block`.

    Both inputs must have single spaces between words. After each factor the parser backtracks by
    `window - 1` words, since a match elsewhere in the reference may cross the boundary.
    """
    text, reference = b" %b " % block, b" %b " % reference
    space_offsets = [0, *accumulate(len(word) + 1 for word in block.split(b" "))]

    def is_unmatched(start: int, end: int) -> bool:
        return text[space_offsets[start] : space_offsets[end] + 1] not in reference

    start, ends = 0, range(len(space_offsets))
    while start + window < len(space_offsets):
        if is_unmatched(start, start + window):
            start += 1
            continue
        end = (
            bisect_left(
                ends, True, start + window + 1, key=partial(is_unmatched, start)
            )
            - 1
        )
        yield start, end
        start = end - window + 1


def _find_reference_links(
    texts: DataFrame, window: int, block_windows: int
) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(_MIN_SHARDS, math.ceil(total_bytes / _TEXT_BYTES_PER_SHARD))
    router = ShardRouter(
        _ENTRY_TYPES, num_shards, lambda hashes: hashes % np.uint64(num_shards)
    )
    # Sort so that a retried task emits the same records.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    entries = router.send(sorted_texts, partial(_index_entries, window, block_windows))
    schema = "doc_id long, block int, ref_id long, ref_block int"
    return tasks.map_shards(entries, num_shards, _search_shard, schema).distinct()


def _index_entries(
    window: int, block_windows: int, batches: Batches
) -> Iterator[list[np.ndarray]]:
    """Yield index entries as (window fingerprint, document id, block id) columns.

    To avoid hot keys, each chunk of texts emits a window only for the first document containing it.
    A link found within the chunk is emitted as two entries keyed by the link's own fingerprint.
    """
    for texts in tasks.text_blocks(batches):
        words = Words.of(texts["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        window_starts = concat_ranges(start_offsets(words.counts), window_counts)
        hashes = window_fingerprints(words.fingerprints(), window)[window_starts]
        doc_ids = np.repeat(texts["doc_id"].to_numpy(), window_counts)
        block_ids = (concat_ranges(0, window_counts) // block_windows).astype(np.int32)

        dup_idx, first_idx = _find_earlier_occurrences(hashes, doc_ids, block_ids)
        link_hashes, unique_idx = _deduplicate_links(
            dup_idx, first_idx, doc_ids, block_ids
        )
        remaining_idx = np.delete(np.arange(len(hashes)), dup_idx)
        keys = np.concatenate([hashes[remaining_idx], link_hashes, link_hashes])
        output_idx = np.concatenate(
            [remaining_idx, dup_idx[unique_idx], first_idx[unique_idx]]
        )
        yield [keys, doc_ids[output_idx], block_ids[output_idx]]


def _search_shard(_: tuple[int, ...], batches: Batches) -> Batches:
    """Link entries to each window's earliest document so far, keeping only its entries in memory."""
    retained = [np.empty(0, dtype) for dtype in _ENTRY_TYPES]
    for batch in tasks.text_blocks(batches, "packet", 32 << 20):
        incoming = packets.unpack(batch, _ENTRY_TYPES)
        hashes, doc_ids, block_ids = (
            np.concatenate(arrays) for arrays in zip(retained, incoming, strict=True)
        )
        dup_idx, first_idx = _find_earlier_occurrences(hashes, doc_ids, block_ids)
        retained = [
            np.delete(column, dup_idx) for column in (hashes, doc_ids, block_ids)
        ]
        unique_idx = _deduplicate_links(dup_idx, first_idx, doc_ids, block_ids)[1]
        dup_idx, first_idx = dup_idx[unique_idx], first_idx[unique_idx]
        yield pa.record_batch(
            [
                doc_ids[dup_idx],
                block_ids[dup_idx],
                doc_ids[first_idx],
                block_ids[first_idx],
            ],
            ["doc_id", "block", "ref_id", "ref_block"],
        )


def _find_earlier_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, block_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows seen in an earlier document, and of their first occurrences."""
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    repeated_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    repeated_idx = repeated_idx[
        np.lexsort(
            (block_ids[repeated_idx], doc_ids[repeated_idx], hashes[repeated_idx])
        )
    ]
    is_run_start = run_start_mask(hashes[repeated_idx])
    first_idx = repeated_idx[is_run_start][np.cumsum(is_run_start) - 1]
    is_duplicate = doc_ids[repeated_idx] > doc_ids[first_idx]
    return repeated_idx[is_duplicate], first_idx[is_duplicate]


def _deduplicate_links(
    dup_idx: np.ndarray,
    first_idx: np.ndarray,
    doc_ids: np.ndarray,
    block_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint of each distinct block pair and the index of one link for it."""
    link_hashes = hash_columns(
        hash_columns(doc_ids[dup_idx], block_ids[dup_idx]),
        doc_ids[first_idx],
        block_ids[first_idx],
    )
    return np.unique(link_hashes, return_index=True)


def _get_linked_blocks(
    texts: DataFrame, links: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Return the words of every block on either side of a link."""
    endpoints = links.select("doc_id", "block").union(
        links.select("ref_id", "ref_block")
    )
    blocks_by_doc = endpoints.groupBy("doc_id").agg(
        F.collect_set("block").alias("blocks")
    )

    def slice_block(words: Column, block: Column) -> Column:
        block_words = F.slice(
            words, block * block_windows + 1, block_windows + window - 1
        )
        return F.struct(
            block.alias("block"), F.array_join(block_words, " ").alias("words")
        )

    blocks = let(
        split_words("text"),
        lambda words: F.transform("blocks", lambda n: slice_block(words, n)),
    )
    return (
        prefilter_by_keys(texts, endpoints)
        .join(blocks_by_doc, "doc_id")
        .select("doc_id", F.inline(blocks))
    )


def _parse_blocks(window: int, block_windows: int, batches: Batches) -> Batches:
    for batch in tasks.text_blocks(batches, "reference"):
        rows = [
            (
                row["doc_id"],
                *(row["block"] * block_windows + offset for offset in factor),
            )
            for row in batch.to_pylist()
            for factor in find_long_factors(
                row["words"].encode(), row["reference"].encode(), window
            )
        ]
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.record_batch(list(columns), ["doc_id", "start", "end"])


def _cut_spans(batches: Batches) -> Batches:
    for batch in tasks.text_blocks(batches):
        texts = batch["text"].to_pylist()
        spans = [
            _merge_spans(factors or []) for factors in batch["factors"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": [len(text.encode().split()) for text in texts],
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, _SPANS),
                "text": pa.array(map(_remove_word_spans, texts, spans), pa.string()),
            }
        )


def _merge_spans(factors: list[list[int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(factors):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _remove_word_spans(text: str, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text
    words = _WORD_AND_SPACE.findall(text)
    boundaries = [0, *(offset for span in spans for offset in span), len(words)]
    retained_ranges = zip(boundaries[::2], boundaries[1::2], strict=True)
    return "".join(word for start, end in retained_ranges for word in words[start:end])
