"""Exact mining of (anchor, positive, hard negative) triplets from labelled embeddings.

Vectors are quantised to integers, so scores are deterministic across machines and summation orders.
Anchors and candidates are hash-partitioned into blocks by id, so frequent labels or vectors cannot
cause skew. Each block pair is processed by one task, which runs a tiled Strassen multiplication and
emits only bounded top-k heaps for Spark to merge. The first search finds the positives; the second
finds the negatives within score windows derived from the positives' scores. Neither side has to be
small enough to broadcast. The cost is O(anchors * rows), as for any exact search.

Edge cases: rows with a null id, label or vector, or a null or non-finite component, are dropped.
The rest are deduplicated by id, keeping the greatest row. Shorter vectors, including empty ones,
are zero-padded. Identical vectors with different ids are distinct rows, and ties go to the smaller
id. Extra columns are ignored. Input with no rows or no anchors gives an empty result. Vector norms
large enough to risk overflowing a 64-bit score raise `OverflowError`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshade.llm import strassen, tasks
from gridshade.llm.corpus import deduplicate_by_id
from gridshade.llm.tasks import Batches
from gridshade.llm.window_heaps import EXCLUDED, MAX_SCORE, WindowHeaps
from gridshade.llm.word_arrays import start_offsets

_MAX_TASKS = 100_000
# Sized so that a tile's scores fit in the CPU cache.
_TILE_ANCHORS, _TILE_CANDIDATES = 128, 1024
_RESULT_COLUMNS = ["anchor_id", "window_id", "score", "vec_id"]


@dataclass(frozen=True)
class MiningConfig:
    """Selection, quantisation and partitioning settings for hard negative mining.

    Attributes:
        positives: number of top-scoring same-label rows per anchor, excluding the anchor itself.
        negatives: number of top-scoring rows with a different label per positive's score window.
        min_percent, max_percent: inclusive window bounds, as percentages of the positive's score.
            Rows below the window add little training signal, and rows above it are likely to be
            mislabelled. A positive with a score below 0 has an empty window.
        scale: a component `x` is quantised to `floor(scale * x)`.
        block_rows: approximate number of anchors, and of candidates, per task. A task uses about
            50 bytes per row per dimension.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_rows: int = 8192

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_rows) < 1:
            raise ValueError(
                "positives, negatives, scale and block_rows must be at least 1"
            )
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError(
                "the window must satisfy 0 <= min_percent < max_percent <= 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the hard negatives for each (anchor, positive) pair.

    Args:
        embeddings: DataFrame with `vec_id`, `embedding` and a `label` of any primitive type.
        is_anchor: predicate that selects the anchor rows. All rows are candidates.

    Returns:
        `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`, and the integer
        inner products with the anchor, `positive_score` and `negative_score`.
    """
    vectors = tasks.write_down(
        _quantise_embeddings(embeddings, is_anchor, config.scale), "vectors"
    )
    grid = _BlockGrid(vectors, config)
    full_range = _score_window(F.lit(0), F.lit(EXCLUDED + 1), F.lit(MAX_SCORE))
    top_same_label = grid.search(
        grid.anchors.withColumn("windows", F.array(full_range)), True
    )
    positives = tasks.write_down(
        top_same_label.select(
            "anchor_id",
            F.col("vec_id").alias("window_id"),
            F.col("score").alias("positive_score"),
        ),
        "positives",
    )

    score = F.col("positive_score")
    low = -_percent_of(-score, config.min_percent)
    high = _percent_of(score, config.max_percent)
    windows = (
        positives.filter(score >= 0)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(
            F.collect_list(_score_window(F.col("window_id"), low, high)).alias(
                "windows"
            )
        )
    )
    negatives = grid.search(grid.anchors.join(windows, "vec_id"), False)
    return negatives.join(positives, ["anchor_id", "window_id"]).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    # A null component makes the predicate null, and Spark orders NaN above infinity.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    quantised = embeddings.filter(F.col("label").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"),
        "label",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "vector"
        ),
        is_anchor.alias("is_anchor"),
    )
    return deduplicate_by_id(quantised, "vec_id")


def _score_window(window_id: Column, low: Column, high: Column) -> Column:
    return F.struct(
        window_id.cast("long").alias("id"), low.alias("low"), high.alias("high")
    )


def _percent_of(score: Column, percent: int) -> Column:
    """Compute `floor(score * percent / 100)` without overflow."""
    return F.floor(score.cast("decimal(19, 0)") * percent / 100).cast("long")


class _BlockGrid:
    """Cartesian product of anchor blocks and candidate blocks."""

    def __init__(self, vectors: DataFrame, config: MiningConfig) -> None:
        self.rows = vectors
        self.anchors = vectors.filter("is_anchor")
        self.mining = config
        counts = vectors.agg(F.count_if("is_anchor"), F.count("*")).first()
        self.height, self.width = (
            max(math.ceil(n / config.block_rows), 1) for n in counts
        )

    def search(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Rank the top-k same-label or different-label rows in each of the anchors' `windows`."""
        top_k = self.mining.positives if same_label else self.mining.negatives
        queries = anchors.withColumns(
            {"down": _block_id(self.height), "along": _explode_block_ids(self.width)}
        )
        candidates = self.rows.withColumns(
            {"down": _explode_block_ids(self.height), "along": _block_id(self.width)}
        )
        num_partitions = min(self.height * self.width, _MAX_TASKS)
        partition_id = (F.col("down") * self.width + F.col("along")) % num_partitions
        cells = (
            queries.unionByName(candidates, allowMissingColumns=True)
            .repartitionById(num_partitions, partition_id.cast("int"))
            .sortWithinPartitions("down", "along", "vec_id")
        )
        schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        hits = tasks.map_batches(
            cells, partial(_search_cells, same_label, top_k), schema
        )
        by_score = Window.partitionBy("anchor_id", "window_id").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("rank", F.row_number().over(by_score)).filter(
            F.col("rank") <= top_k
        )


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))


def _search_cells(same_label: bool, size: int, batches: Batches) -> Batches:
    for _, cell_batches in tasks.groups(batches, ["down", "along"]):
        cell = pa.concat_batches(list(cell_batches))
        is_anchor = cell["windows"].is_valid()
        if not 0 < is_anchor.true_count < len(cell):
            continue
        labels = cell["label"].dictionary_encode().indices
        cell = cell.drop_columns("label").append_column("label", labels)
        anchors = cell.filter(is_anchor)
        candidates = cell.filter(pc.invert(is_anchor))
        yield _search_cell(anchors, candidates, same_label, size)


def _search_cell(
    anchors: pa.RecordBatch, candidates: pa.RecordBatch, same_label: bool, size: int
) -> pa.RecordBatch:
    window_ids, lows, highs = (
        field.to_numpy() for field in anchors["windows"].flatten().flatten()
    )
    window_counts = anchors["windows"].value_lengths().to_numpy()
    window_offsets = start_offsets(window_counts)
    anchor_ids = anchors["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    candidate_labels = candidates["label"].to_numpy()

    heaps = WindowHeaps(lows, highs, size)
    for rows, columns, scores in _score_tiles(anchors["vector"], candidates["vector"]):
        is_excluded = anchor_labels[rows, None] == candidate_labels[columns]
        if same_label:
            is_excluded = ~is_excluded | (
                anchor_ids[rows, None] == candidate_ids[columns]
            )
        scores = np.where(is_excluded, EXCLUDED, scores)
        for idx in range(window_counts[rows].max()):
            mask = window_counts[rows] > idx
            heaps.offer(
                window_offsets[rows][mask] + idx, scores[mask], candidate_ids[columns]
            )

    window_indices, *hits = np.array(list(heaps.entries()), np.int64).reshape(-1, 3).T
    window_anchors = np.repeat(anchor_ids, window_counts)
    return pa.record_batch(
        [window_anchors[window_indices], window_ids[window_indices], *hits],
        _RESULT_COLUMNS,
    )


def _score_tiles(
    anchors: pa.ListArray, candidates: pa.ListArray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    dimensions = max(
        pc.max(vectors.value_lengths()).as_py() for vectors in (anchors, candidates)
    )
    left = _zero_pad(anchors, dimensions)
    right = _zero_pad(candidates, dimensions)
    if (
        math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in (left, right))
        >= 2.0**62
    ):
        raise OverflowError(
            "scores may not fit 64 bits; normalise the vectors or lower the scale"
        )
    for row_start in range(0, len(left), _TILE_ANCHORS):
        rows = slice(row_start, row_start + _TILE_ANCHORS)
        for column_start in range(0, len(right), _TILE_CANDIDATES):
            columns = slice(column_start, column_start + _TILE_CANDIDATES)
            yield rows, columns, strassen.multiply(left[rows], right[columns].T)


def _zero_pad(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix
