"""Mix sources to target weights, where a document may belong to several sources.

Spark aggregates word counts per membership pattern, a min-cost flow allocates them to the source
quotas, and seeded sampling of whole documents fills the allocation. Each pattern is sampled in
strata with a bounded number of documents, so a source that dominates the corpus causes no skew.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.llm import mix_plan, tasks
from gridshade.llm.corpus import (
    deduplicate_by_id,
    quoted,
    unique_column_name,
    split_words,
)
from gridshade.llm.mix_plan import Source
from gridshade.llm.tasks import Batches

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_STRATUM_DOCUMENTS = 2000
_PLAN_SCHEMA = pa.schema(
    {
        "membership": pa.string(),
        "pattern": pa.int64(),
        "strata": pa.int64(),
        "epochs": pa.list_(pa.float64()),
    }
)
_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixResult:
    """Per-document sample counts and per-source totals for a data mix.

    Attributes:
        documents: one row per document with `doc_id`, `sources`, `size` in words, `draws` (copies
            sampled for each of its sources), `copies` and `taken` (words, including repeats).
        sources: one row per source with `source`, `source_size`, `target` and `routed` (words
            allocated by the flow solver). A size check guarantees that this table is small.
    """

    documents: DataFrame
    sources: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document, preserving all columns."""
        copy_col = unique_column_name(docs, "copy")
        copy_counts = self.documents.filter("copies > 0").select(
            "doc_id", F.col("copies").alias(copy_col)
        )
        return (
            deduplicate_by_id(docs)
            .join(copy_counts, "doc_id")
            .withColumn(copy_col, F.explode(F.sequence(F.lit(1), copy_col)))
            .select(*map(quoted, docs.columns))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    memberships: Column | None = None,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> MixResult:
    """Sample whole documents so that each source's word count approximates its share of the budget.

    Null is a valid source and is assigned to documents with no membership. Null or empty text has
    size 0 and is never sampled. Documents are never split or truncated. Rows with a null `doc_id`
    are dropped, and duplicate IDs resolve to the row with the maximum text. Other columns are
    ignored. The result is deterministic for a given input and seed, regardless of partitioning.
    Empty input produces an empty mix.

    Args:
        weights: a mapping from source to weight, or a function that builds one from the sources
            sorted by code point, nulls last. Sources without a positive weight are not sampled.
        budget_share: total word budget, as a multiple of the corpus word count.
        max_epochs: maximum copies of a document. Each target is capped at this multiple of its
            source's size, and the excess is redistributed to the other sources by weight.
        memberships: array column of each document's sources. Defaults to just its `source`.
        max_patterns: maximum number of distinct membership patterns. Exceeding it raises an error,
            because the flow is solved in a single process.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    spark = docs.sparkSession
    doc_sizes = tasks.write_down(
        _compute_document_sizes(docs, memberships), "document-sizes"
    )
    totals = doc_sizes.groupBy("membership").agg(F.sum("size"), F.count("*"))
    pattern_rows = sorted(totals.limit(max_patterns + 1).collect())
    if len(pattern_rows) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} distinct sets of sources"
        )

    pattern_sizes = {
        tuple(json.loads(membership)): size for membership, size, _ in pattern_rows
    }
    source_sizes = mix_plan.compute_source_sizes(pattern_sizes)
    targets = mix_plan.compute_capped_targets(
        Fraction(budget_share) * sum(pattern_sizes.values()),
        weights(list(source_sizes)) if callable(weights) else weights,
        {source: size * max_epochs for source, size in source_sizes.items()},
    )
    quotas = {source: round(target) for source, target in targets.items()}
    allocations = mix_plan.allocate_words(pattern_sizes, quotas, max_epochs)

    plan = []
    allocated_words = dict.fromkeys(source_sizes, 0)
    for pattern, (membership, size, num_docs) in zip(
        pattern_sizes, pattern_rows, strict=True
    ):
        epochs = [num_words / max(size, 1) for num_words in allocations[pattern]]
        plan.append(
            (membership, len(plan), math.ceil(num_docs / _STRATUM_DOCUMENTS), epochs)
        )
        for source, num_words in zip(pattern, allocations[pattern], strict=True):
            allocated_words[source] += num_words
    summary = [
        (name, size, float(targets[name]), allocated_words[name])
        for name, size in source_sizes.items()
    ]
    return MixResult(
        _sample_documents(
            doc_sizes,
            spark.createDataFrame(_to_arrow_table(plan, _PLAN_SCHEMA)),
            max_epochs,
            seed,
        ),
        spark.createDataFrame(_to_arrow_table(summary, _SOURCES_SCHEMA)),
    )


def _compute_document_sizes(docs: DataFrame, memberships: Column | None) -> DataFrame:
    raw_sources = (F.array("source") if memberships is None else memberships).cast(
        "array<string>"
    )
    sources = F.when(
        F.size(raw_sources) > 0, F.array_sort(F.array_distinct(raw_sources))
    ).otherwise(F.array(F.lit(None).cast("string")))
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", "text", sources.alias("sources"))
    )
    return unique_docs.select(
        F.col("doc_id").cast("long"),
        "sources",
        F.to_json("sources").alias("membership"),
        F.size(split_words("text")).cast("long").alias("size"),
    )


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _sample_documents(
    doc_sizes: DataFrame, plan: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    sampling_key = F.xxhash64(F.lit(seed), "doc_id")
    stratified = (
        doc_sizes.join(F.broadcast(plan), "membership")
        .withColumns(
            {"lot": sampling_key, "stratum": F.pmod(sampling_key, F.col("strata"))}
        )
        .drop("membership", "strata")
    )
    sampled = tasks.map_groups(
        stratified,
        ["pattern", "stratum"],
        partial(_sample_stratum, max_epochs),
        "doc_id long, sources array<string>, size long, draws array<long>, copies long",
    )
    return sampled.withColumn("taken", F.col("copies") * F.col("size"))


def _sample_stratum(max_epochs: int, _: tuple[int, ...], batches: Batches) -> Batches:
    """Sample each source's share of a stratum, using every document before repeating any."""
    rows = pa.concat_batches(list(batches)).sort_by(
        [("lot", "ascending"), ("doc_id", "ascending")]
    )
    sizes = rows["size"].to_numpy()
    sampling_rates = rows["epochs"][0].as_py()
    draws = np.zeros((len(rows), len(sampling_rates)), np.int64)
    for source_idx, rate in enumerate(sampling_rates):
        remaining_words = round(rate * sizes.sum())
        for epoch in range(max_epochs):
            eligible = np.flatnonzero((draws.sum(axis=1) == epoch) & (sizes > 0))
            if sizes[eligible].sum() > remaining_words:
                draws[
                    eligible[_find_closest_subset(sizes[eligible], remaining_words)],
                    source_idx,
                ] += 1
                break
            draws[eligible, source_idx] += 1
            remaining_words -= sizes[eligible].sum()
    offsets = np.arange(len(rows) + 1) * len(sampling_rates)
    yield pa.record_batch(
        {
            **{name: rows[name] for name in ("doc_id", "sources", "size")},
            "draws": pa.ListArray.from_arrays(offsets, draws.ravel()),
            "copies": draws.sum(axis=1),
        }
    )


def _find_closest_subset(sizes: np.ndarray, target_size: int) -> np.ndarray:
    """Return a mask of documents whose sizes sum to approximately `target_size`.

    Picks the closer of two in-order greedy passes. The second preselects the first document that
    did not fit, in case skipping a long document leaves a gap that later ones cannot fill.
    """

    def fill_greedily(mask: np.ndarray) -> np.ndarray:
        remaining = target_size - sizes[mask].sum()
        for i, size in enumerate(sizes.tolist()):
            if size <= remaining and not mask[i]:
                mask[i], remaining = True, remaining - size
        return mask

    greedy_mask = fill_greedily(np.zeros(len(sizes), bool))
    alternative_mask = fill_greedily(np.arange(len(sizes)) == np.argmin(greedy_mask))
    return min(
        greedy_mask,
        alternative_mask,
        key=lambda mask: abs(sizes[mask].sum() - target_size),
    )
