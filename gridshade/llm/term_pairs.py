"""Compute the Gram matrix of TF-IDF passage vectors in a single scan over the texts.

The matrix has one row and one column per term, regardless of the number of passages, and the same
right singular vectors as the passage matrix. Each task computes partial sums for its passages, and
a shuffle merges them by stripe (a block of consecutive rows).
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.llm import tasks
from gridshade.llm.memory import on_small_pages
from gridshade.llm.passages import Terms, TfidfVectorizer
from gridshade.llm.tasks import Batches

# Each task accumulates pairs of the most frequent terms in a dense array of up to DENSE_PAIRS
# cells. Rarer pairs go into a sparse buffer that is flushed once it reaches LISTED_PAIRS entries.
DENSE_PAIRS = 1 << 22
LISTED_PAIRS = 1 << 19

_PASSAGES_PER_CHUNK = 256
_STRIPE_ROWS = 64
_STRIPE_SCHEMA = "stripe long, cells binary, sums binary"
_ROW_SCHEMA = "columns array<int>, values array<double>"


def gram_rows(texts: DataFrame, vectorizer: TfidfVectorizer) -> DataFrame:
    """Return sparse Gram rows (`columns`, `values`), scaling passages by their text's `weight`."""
    shared = texts.sparkSession.sparkContext.broadcast(vectorizer)
    weighted = texts.select("text", F.col("weight").cast("double"))
    sum_pairs = partial(_sum_pairs, shared, DENSE_PAIRS, LISTED_PAIRS)
    upper = tasks.map_batches(weighted, sum_pairs, _STRIPE_SCHEMA)
    symmetric = tasks.map_groups(
        upper, ["stripe"], partial(_symmetrize_stripe, len(vectorizer)), _STRIPE_SCHEMA
    )
    rows = tasks.map_groups(
        symmetric, ["stripe"], partial(_build_matrix_rows, shared), _ROW_SCHEMA
    )
    rows = tasks.write_down(rows, "term-pairs")
    shared.destroy()
    return rows


def _order_by_frequency(vectorizer: TfidfVectorizer) -> np.ndarray:
    return np.argsort(vectorizer.idf, kind="stable")


def _pairs(
    vectorizer: TfidfVectorizer, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat upper-triangle indices and contributions for the term pairs of each passage."""
    ranks = np.argsort(_order_by_frequency(vectorizer))
    for block in tasks.text_blocks(batches):
        terms = Terms.of(block["text"])
        columns, norms = vectorizer.vectors(terms)
        squared_weights = np.square(
            block["weight"].to_numpy()[terms.passages()[0]] / norms
        )
        term_counts = (columns < len(vectorizer)).sum(axis=1)
        for count in np.unique(term_counts[term_counts > 0]):
            first, second = np.triu_indices(count)
            passage_indices = np.flatnonzero(term_counts == count)
            for start in range(0, len(passage_indices), _PASSAGES_PER_CHUNK):
                chunk = passage_indices[start : start + _PASSAGES_PER_CHUNK]
                chunk_ranks = np.sort(ranks[columns[chunk, :count]], axis=1).T.copy()
                cells = (chunk_ranks * len(vectorizer))[first] + chunk_ranks[second]
                yield cells.ravel(), np.tile(squared_weights[chunk], len(first))


@on_small_pages
def _sum_pairs(
    shared: Broadcast, dense_pairs: int, listed_pairs: int, batches: Batches
) -> Batches:
    width = len(shared.value)
    dense = np.zeros(min(width * width, dense_pairs))
    sparse_buffer = []
    n_buffered = 0
    for cells, values in _pairs(shared.value, batches):
        rare_indices = np.flatnonzero(cells >= len(dense))
        if len(rare_indices):
            sparse_buffer.append((cells[rare_indices], values[rare_indices]))
            n_buffered += len(rare_indices)
            cells[rare_indices], values[rare_indices] = 0, 0
        np.add.at(dense, cells, values)
        if n_buffered >= listed_pairs:
            yield from _build_stripes(width, sparse_buffer)
            sparse_buffer, n_buffered = [], 0
    if sparse_buffer:
        yield from _build_stripes(width, sparse_buffer)
    for start in range(0, len(dense), _STRIPE_ROWS * width):
        cells = start + np.flatnonzero(dense[start : start + _STRIPE_ROWS * width])
        yield from _build_stripes(width, [(cells, dense[cells])])


def _build_stripes(width: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> Batches:
    cells, values = map(np.concatenate, zip(*parts, strict=True))
    cells, inverse = np.unique(cells, return_inverse=True)
    sums = np.bincount(inverse, values)
    stripes, cells = np.divmod(cells, _STRIPE_ROWS * width)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(stripes, prepend=-1)), len(cells)]
    ):
        yield pa.record_batch(
            {
                "stripe": [int(stripes[start])],
                "cells": [cells[start:end].astype(np.uint32).tobytes()],
                "sums": [sums[start:end].tobytes()],
            }
        )


def _sum_stripe(width: int, batches: Batches) -> np.ndarray:
    stripe = np.zeros(_STRIPE_ROWS * width)
    for batch in batches:
        for cells, sums in zip(batch["cells"], batch["sums"], strict=True):
            stripe[np.frombuffer(cells.as_py(), np.uint32)] += np.frombuffer(
                sums.as_py()
            )
    return stripe.reshape(_STRIPE_ROWS, width)


def _symmetrize_stripe(width: int, key: tuple[int], batches: Batches) -> Batches:
    stripe = _sum_stripe(width, batches)
    rows, columns = np.nonzero(stripe)
    sums = stripe[rows, columns]
    rows = rows + key[0] * _STRIPE_ROWS
    off_diagonal = rows != columns
    lower = (columns * width + rows)[off_diagonal], sums[off_diagonal]
    return _build_stripes(width, [(rows * width + columns, sums), lower])


def _build_matrix_rows(shared: Broadcast, key: tuple[int], batches: Batches) -> Batches:
    vectorizer = shared.value
    order = _order_by_frequency(vectorizer).astype(np.int32)
    terms = order[key[0] * _STRIPE_ROWS :]
    for term, sums in zip(terms, _sum_stripe(len(vectorizer), batches), strict=False):
        columns = order[sums != 0]
        values = sums[sums != 0] * vectorizer.idf[columns] * vectorizer.idf[term]
        yield pa.record_batch({"columns": [columns], "values": [values]})
