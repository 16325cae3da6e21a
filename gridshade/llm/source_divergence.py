"""Measure term distribution divergence between each language's sources, and the terms driving it.

A group is a (language, source) pair. Each group assigns every term in the language's vocabulary a
smoothed probability `p`, stored as a fixed-point integer in billionths. The distance between two
probabilities is `floor((p - q)**2 / (p + q))` (triangular discrimination). All arithmetic uses
integers, so results don't depend on partitioning.

Smoothing also gives absent terms a probability, but they are never materialized. The sparse
group-by-term matrix is partitioned into bands of groups and stripes of terms, and each resulting
tile is encoded as a k2-tree. Large groups and frequent terms are sorted first, so empty cells
cluster in large quadrants. The tiles of a stripe are traversed jointly, two bands at a time, and
Spark sums across stripes. A large source or language is therefore distributed over tasks by term.

Edge cases: a null text, language or source is treated as an empty string; texts are never
truncated; every row counts as a document, including duplicates and rows without an id; a group with
no terms has a uniform distribution; all distances are 0 in a language with no vocabulary; ties are
broken by item in UTF-8 order; extra columns are ignored; empty input gives empty output.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridshade.llm import tasks
from gridshade.llm.corpus import empty_if_null
from gridshade.llm.k2_tree import K2Tree, SparseRows, compute_row_distances
from gridshade.llm.tasks import Batches
from gridshade.llm.word_arrays import Words, run_start_mask

# A term is a run of ASCII letters (lowercased) and non-ASCII characters.
_TERM_TRANSLATION_TABLE = re.sub(rb"[^a-z\x80-\xFF]", b" ", bytes(range(256)).lower())
_COUNT_BLOCK_BYTES = 8 << 20

FIXED_POINT_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "stripe", "band"]


@dataclass(frozen=True)
class TermMatrix:
    """Per-group term counts, used to build the source distance and marker term reports.

    Attributes:
        groups: `lang`, `source`, the group's `band` and `row`, and `absent_p`, its smoothed
            probability for an absent term.
        stripes: `lang`, `stripe`, its `width` in terms and the `depth` of its trees.
        cells: the `count` and probability `p` of each `term` present in a group, the language-wide
            probability `lang_p`, and the cell's `band`, `row`, `stripe` and `column`.
    """

    groups: DataFrame
    stripes: DataFrame
    cells: DataFrame

    @staticmethod
    def count(
        docs: DataFrame,
        min_documents: int = 10,
        pseudo_count: int = 2,
        tile_side: int = 1000,
    ) -> "TermMatrix":
        """Count the terms in `text` by `lang` and `source` in one scan, lowercasing ASCII letters.

        Args:
            min_documents: minimum document frequency for a term to be in a language's vocabulary.
            pseudo_count: additive smoothing constant, so that `p = 1 + floor(FIXED_POINT_SCALE *
                (count + pseudo_count) / (total + pseudo_count * vocabulary_size))`.
            tile_side: the maximum number of groups, and approximate number of terms, per tile.
        """
        if min(pseudo_count, tile_side) < 1:
            raise ValueError("pseudo_count and tile_side must be at least 1")
        counts = tasks.write_down(_term_counts(docs), "term-counts")
        vocabulary = tasks.write_down(
            _build_vocabulary(counts, min_documents), "vocabulary"
        )
        lang_totals = vocabulary.groupBy("lang").agg(
            F.count("*").alias("terms"), F.sum("count").alias("total")
        )
        lang_totals = tasks.write_down(lang_totals, "languages")
        columns = _assign_matrix_columns(
            vocabulary.join(lang_totals, "lang"), pseudo_count, tile_side
        )
        columns = tasks.write_down(columns, "columns")
        vocab_counts = tasks.write_down(
            counts.drop("documents").join(columns, ["lang", "term"]), "cells"
        )
        groups = _group_totals(counts, vocab_counts).join(
            lang_totals.drop("total"), "lang", "left"
        )
        groups = tasks.write_down(
            _assign_matrix_rows(groups, pseudo_count, tile_side), "groups"
        )
        cells = vocab_counts.join(groups, _GROUP_KEYS).withColumn(
            "p", _smoothed_probability(F.col("count"), pseudo_count)
        )
        return TermMatrix(groups, _build_stripes(groups, columns), cells)

    def source_distances(self) -> DataFrame:
        """Rank each group's `other` sources in the same language by descending `distance`."""
        schema = "lang string, source string, other string, distance long"
        distances = (
            tasks.map_batches(self._tile_pairs(), _compute_tile_distances, schema)
            .groupBy(*_GROUP_KEYS, "other")
            .agg(F.sum("distance").alias("distance"))
        )
        return _rank_by_distance(distances, "other")

    def marker_terms(self, top_n: int = 10) -> DataFrame:
        """Rank each group's most overrepresented `term`s by `distance` from its language."""
        excess = F.col("p") - F.col("lang_p")
        distance = _integer_divide(excess * excess, F.col("p") + F.col("lang_p")).alias(
            "distance"
        )
        overrepresented = self.cells.filter(excess > 0).select(
            *_GROUP_KEYS, "term", distance
        )
        return _rank_by_distance(overrepresented, "term").filter(F.col("rank") <= top_n)

    def _tile_pairs(self) -> DataFrame:
        """Pair each `tile` with every `earlier` tile in its stripe, and once with null."""
        tile_cells = (
            self.cells.groupBy(_TILE_KEYS)
            .agg(F.collect_list(F.struct("row", "column", "p")).alias("cells"))
            .join(self.stripes, ["lang", "stripe"])
        )
        schema = "lang string, stripe long, band long, bits binary, shares array<long>"
        trees = tasks.map_batches(tile_cells, _pack_tiles, schema)
        members = F.sort_array(F.collect_list(F.struct("row", "source", "absent_p")))
        bands = self.groups.groupBy("lang", "band").agg(members.alias("members"))
        grid = self.stripes.join(bands, "lang").join(trees, _TILE_KEYS, "left")
        tile = F.struct(
            "members", "bits", F.coalesce("shares", F.array()).alias("shares")
        )
        tiles = tasks.write_down(
            grid.select(*_TILE_KEYS, "width", "depth", tile.alias("tile")), "tiles"
        )

        earlier_tiles = tiles.select(*_TILE_KEYS, F.col("tile").alias("earlier"))
        # Band -1 matches no tile, so the left join gives a null `earlier` for the self-comparison.
        exploded_tiles = tiles.withColumn(
            "band", F.explode(F.sequence(F.lit(-1), F.col("band") - 1))
        )
        num_partitions = int(
            tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return exploded_tiles.join(earlier_tiles, _TILE_KEYS, "left").repartition(
            num_partitions
        )


def divergence_audit(
    docs: DataFrame, top_terms: int = 10, **count_kwargs: int
) -> DataFrame:
    """Return the union of the source distance and marker term reports.

    The columns are `lang`, `source`, `part` ("pair" or "term"), `item`, `value` and `rank`.
    `count_kwargs` is passed to `TermMatrix.count`.
    """

    def format_report(part_name: str, report: DataFrame, item_col: str) -> DataFrame:
        renamed = report.withColumnsRenamed({item_col: "item", "distance": "value"})
        return renamed.select(
            *_GROUP_KEYS, F.lit(part_name).alias("part"), "item", "value", "rank"
        )

    matrix = TermMatrix.count(docs, **count_kwargs)
    pairs = format_report("pair", matrix.source_distances(), "other")
    return pairs.union(format_report("term", matrix.marker_terms(top_terms), "term"))


def _term_counts(docs: DataFrame) -> DataFrame:
    """Aggregate `count` and `documents` by group and `term`; a null term preserves empty groups."""
    texts = docs.select(
        *(empty_if_null(name).alias(name) for name in [*_GROUP_KEYS, "text"])
    )
    schema = "lang string, source string, term string, count long, documents long"
    return (
        tasks.map_batches(texts, _count_terms, schema)
        .groupBy(*_GROUP_KEYS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def _count_terms(batches: Batches) -> Batches:
    for block in tasks.text_blocks(batches, size=_COUNT_BLOCK_BYTES):
        raw_texts = block["text"].cast(pa.binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_TERM_TRANSLATION_TABLE) for text in raw_texts]
        )
        words = Words.of(normalized.view(pa.string()))
        key_codes = [
            block[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
        ]
        _, first_rows, group_idx = np.unique(
            key_codes, axis=1, return_index=True, return_inverse=True
        )

        num_rows = len(block)
        num_terms = len(words.vocabulary)
        doc_idx = np.repeat(np.arange(num_rows), words.counts)
        occurrences = np.sort(
            (first_rows[group_idx][doc_idx] * num_terms + words.codes) * num_rows
            + doc_idx
        )
        starts = np.flatnonzero(run_start_mask(occurrences // num_rows))
        row_idx, term_idx = np.divmod(occurrences[starts] // num_rows, num_terms)
        counts = np.diff(starts, append=len(occurrences))
        doc_counts = np.add.reduceat(
            run_start_mask(occurrences), starts, dtype=np.int64
        )

        groups = block.select(_GROUP_KEYS)
        zeros = np.zeros(len(first_rows), np.int64)
        yield _build_counts_batch(
            groups.take(row_idx), words.vocabulary.take(term_idx), counts, doc_counts
        )
        yield _build_counts_batch(
            groups.take(first_rows), pa.nulls(len(zeros), "string"), zeros, zeros
        )


def _build_counts_batch(
    groups: pa.RecordBatch, *columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [*groups.columns, *columns], [*_GROUP_KEYS, "term", "count", "documents"]
    )


def _build_vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    return (
        counts.filter(F.col("term").isNotNull())
        .groupBy("lang", "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= min_documents)
    )


def _assign_matrix_columns(
    vocabulary: DataFrame, pseudo_count: int, tile_side: int
) -> DataFrame:
    stripe = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / tile_side))
    frequency_window = Window.partitionBy("lang", "stripe").orderBy(
        F.desc("documents"), "term"
    )
    return vocabulary.withColumn("stripe", stripe).select(
        "lang",
        "term",
        "stripe",
        (F.row_number().over(frequency_window) - 1).alias("column"),
        _smoothed_probability(F.col("count"), pseudo_count).alias("lang_p"),
    )


def _group_totals(counts: DataFrame, vocab_counts: DataFrame) -> DataFrame:
    zero_counts = counts.select(*_GROUP_KEYS, F.lit(0).alias("count"))
    combined = zero_counts.unionByName(vocab_counts.select(zero_counts.columns))
    return combined.groupBy(_GROUP_KEYS).agg(F.sum("count").alias("total"))


def _assign_matrix_rows(
    groups: DataFrame, pseudo_count: int, tile_side: int
) -> DataFrame:
    row_idx = (
        F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("total"), "source")
        )
        - 1
    )
    return groups.withColumns(
        {
            "band": _integer_divide(row_idx, F.lit(tile_side)),
            "row": row_idx % tile_side,
            "absent_p": F.coalesce(
                _smoothed_probability(F.lit(0), pseudo_count), F.lit(1)
            ),
        }
    )


def _build_stripes(groups: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute stripe dimensions. A language with no vocabulary gets one zero-width stripe."""
    widths = columns.groupBy("lang", "stripe").agg(F.count("*").alias("width"))
    heights = groups.groupBy("lang").agg((F.max("row") + 1).alias("height"))
    depth = F.length(F.bin(F.greatest("width", "height") - 1))
    return (
        heights.join(widths, "lang", "left")
        .fillna(0)
        .withColumn("depth", depth)
        .drop("height")
    )


def _smoothed_probability(count: Column, pseudo_count: int) -> Column:
    """Compute a smoothed probability from the `total` and `terms` columns.

    The fixed-point arithmetic is exact for any 64-bit count.
    """
    scaled = (count + pseudo_count).cast("decimal(19, 0)") * FIXED_POINT_SCALE
    return 1 + _integer_divide(scaled, F.col("total") + pseudo_count * F.col("terms"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _rank_by_distance(distances: DataFrame, item_col: str) -> DataFrame:
    rank_window = Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("distance"), item_col)
    return distances.withColumn("rank", F.row_number().over(rank_window))


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // (p + q)


def _pack_tiles(batches: Batches) -> Batches:
    for batch in batches:
        trees = [
            K2Tree.of(*(field.to_numpy() for field in cells.values.flatten()), depth)
            for cells, depth in zip(
                batch["cells"], batch["depth"].to_pylist(), strict=True
            )
        ]
        bits = pa.array([tree.packed_bits() for tree in trees], pa.binary())
        probs = pa.array([tree.values for tree in trees], pa.list_(pa.int64()))
        yield batch.select(_TILE_KEYS).append_column("bits", bits).append_column(
            "shares", probs
        )


def _unpack_tile(tile: pa.StructScalar) -> tuple[pa.Array, SparseRows]:
    members = tile["members"].values
    tree = K2Tree.unpacked(tile["bits"].as_py(), tile["shares"].values.to_numpy())
    return members.field("source"), SparseRows(
        tree, members.field("absent_p").to_numpy()
    )


def _compute_tile_distances(batches: Batches) -> Batches:
    for batch in batches:
        for pair in batch.to_struct_array():
            sources, rows = _unpack_tile(pair["tile"])
            is_self_pair = not pair["earlier"].is_valid
            other_sources, other_rows = (
                (sources, rows) if is_self_pair else _unpack_tile(pair["earlier"])
            )
            width = pair["width"].as_py()
            depth = pair["depth"].as_py()
            distances = compute_row_distances(rows, other_rows, width, depth, _distance)
            pair_mask = (
                np.tri(len(sources), k=-1) if is_self_pair else np.ones(distances.shape)
            )
            source_idx, other_idx = np.nonzero(pair_mask)
            pair_sources = [sources.take(source_idx), other_sources.take(other_idx)]
            yield pa.record_batch(
                {
                    "lang": pa.repeat(pair["lang"], 2 * len(source_idx)),
                    "source": pa.concat_arrays(pair_sources),
                    "other": pa.concat_arrays(pair_sources[::-1]),
                    "distance": np.tile(distances[source_idx, other_idx], 2),
                }
            )
