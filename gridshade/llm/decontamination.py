"""Find documents that quote or paraphrase benchmark items, using latent semantic retrieval.

The first scan counts document frequencies over the corpus, and the second sums term products over
all its TF-IDF passages. A distributed randomised SVD of these sums gives the passages' latent
space. A final scan projects every document passage, retrieves benchmark passages by cosine
similarity, and verifies the candidates by longest common subsequence, shared phrases and answers.
Items below the minimum quotation length are also looked up by exact match. No text is shuffled.
A large benchmark is split into blocks, each with its own latent space. Fitting takes one scan per
block, while a single scan can search many blocks.

Edge cases: null or empty text never matches; long texts are not truncated; documents and items with
a null id are ignored; rows sharing a `doc_id` count as one document, contaminated if any row is,
and likewise for rows sharing an `item_id`; extra columns are ignored; an empty benchmark or corpus
produces an empty result.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridshade.llm import tasks
from gridshade.llm.corpus import quoted
from gridshade.llm.latent_index import LatentIndex
from gridshade.llm.leak_checks import BenchmarkItem, LeakRules
from gridshade.llm.memory import on_small_pages
from gridshade.llm.passages import STRIDE, CorpusFrequencies, Terms, TfidfVectorizer
from gridshade.llm.short_items import ShortItemIndex
from gridshade.llm.tasks import Batches

_SENTENCE_BREAK = re.compile(r"(?<=[.?!:])\s+|(?<=[。？！：])(?=.)|\n")
# Each fitting task emits a matrix of partial sums, so its input should be much larger than that.
_TERMS_PER_TASK = 8_000_000
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "item_terms": pa.int64(),
        "subsequence": pa.int64(),
        "longest_run": pa.int64(),
        "in_phrases": pa.int64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    Attributes:
        rank: number of dimensions in the latent space.
        min_cosine: minimum cosine similarity for a candidate. A 13-term quotation scores about 0.4,
            but only half of that if its terms are common.
        block_words: approximate number of benchmark words per latent space (about 6 MB each).
        blocks_per_scan: number of blocks broadcast together and searched in one scan.
    """

    rank: int = 192
    min_cosine: float = 0.18
    block_words: int = 30_000
    blocks_per_scan: int = 24


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return one row per document row and leaked benchmark item.

    Args:
        benchmark: `item_id`, `text` and an optional `answer` column. If an item has no answer, its
            last sentence is used instead.

    Returns:
        `doc_id`, `item_id`, `cosine` (of the closest passages; null for a short item found only by
        exact match), `item_terms`, and the best matching span's `subsequence`, `longest_run`,
        `in_phrases` and `answer_found`.
    """
    spark = docs.sparkSession
    schema = from_arrow_schema(_LEAK_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.filter("item_id IS NOT NULL").select(
        F.col("item_id").cast("long"),
        F.concat_ws(" ", "text", answer).alias("text"),
        answer.cast("string").alias("answer"),
    )
    term_counts = tasks.map_batches(items.distinct(), _count_terms, "terms long")
    num_terms = term_counts.agg(F.sum("terms")).first()[0]
    if not num_terms:
        return spark.createDataFrame(_LEAK_SCHEMA.empty_table(), schema)

    frequencies = CorpusFrequencies.count(texts)
    num_blocks = math.ceil(num_terms / retrieval.block_words)
    # Cap the total corpus weight at that of one block so it cannot dominate the benchmark items.
    weight = min(math.sqrt(num_terms / num_blocks / max(frequencies.terms, 1)), 1.0)
    num_partitions = max(
        frequencies.terms // _TERMS_PER_TASK, 2 * spark.sparkContext.defaultParallelism
    )
    corpus = texts.select("text", F.lit(weight).alias("weight")).coalesce(
        num_partitions
    )

    def index_block(block_id: int) -> _BenchmarkBlock | None:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        return _BenchmarkBlock.index(
            block_items, corpus, frequencies, retrieval.rank, rules.run_terms
        )

    leak_dfs = []
    for block_batch in batched(
        filter(None, map(index_block, range(num_blocks))), retrieval.blocks_per_scan
    ):
        broadcast_blocks = spark.sparkContext.broadcast(block_batch)
        search = partial(_search, broadcast_blocks, rules, retrieval.min_cosine)
        leak_dfs.append(
            tasks.write_down(tasks.map_batches(texts, search, schema), "leaks")
        )
        broadcast_blocks.destroy()
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `contaminated`, the leaked `item_ids` and the maximum item `overlap` per `doc_id`."""
    per_document = leaks.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max(F.greatest("subsequence", "in_phrases") / F.col("item_terms")).alias(
            "overlap"
        ),
    )
    ids = docs.select("doc_id").dropna().distinct()
    return ids.join(per_document, "doc_id", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop contaminated documents and rows with a null id, preserving all columns."""
    clean_docs = docs.filter("doc_id IS NOT NULL").join(
        leaks.select("doc_id"), "doc_id", "left_anti"
    )
    return clean_docs.select(*map(quoted, docs.columns))


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items with their passage index and each passage's item and offset."""

    ids: list[int]
    items: list[BenchmarkItem]
    passages: tuple[np.ndarray, np.ndarray]
    latent: LatentIndex
    short: ShortItemIndex

    @staticmethod
    def index(
        items: DataFrame,
        corpus: DataFrame,
        frequencies: CorpusFrequencies,
        rank: int,
        short_item_threshold: int,
    ) -> "_BenchmarkBlock | None":
        rows = sorted(
            items.distinct().collect(), key=lambda row: (row.item_id, row.text)
        )
        terms = Terms.of(pa.array([row.text for row in rows] or [""]))
        if not len(terms.values):
            return None
        answers = [
            row.answer or _SENTENCE_BREAK.split(row.text.strip())[-1] for row in rows
        ]
        answer_lengths = Terms.of(pa.array(answers)).counts.tolist()
        training_df = corpus.union(items.select("text", F.lit(1.0)))
        return _BenchmarkBlock(
            [row.item_id for row in rows],
            [
                BenchmarkItem(terms.of_text(n).tolist(), length)
                for n, length in enumerate(answer_lengths)
            ],
            terms.passages(),
            LatentIndex.fit(
                terms, TfidfVectorizer(terms.values, frequencies), training_df, rank
            ),
            ShortItemIndex(terms, below=short_item_threshold),
        )

    def leaks(
        self, terms: Terms, rules: LeakRules, min_cosine: float
    ) -> Iterator[tuple]:
        (text_indices, text_offsets), (item_indices, item_offsets) = (
            terms.passages(),
            self.passages,
        )
        hits, cosines = defaultdict(list), {}
        for text_passage, item_passage, cosine in self.latent.search(terms, min_cosine):
            pair = text_indices[text_passage], item_indices[item_passage]
            hits[pair].append(text_offsets[text_passage] - item_offsets[item_passage])
            cosines[pair] = max(cosines.get(pair, min_cosine), min(cosine, 1.0))
        for text_idx, item_idx, start in self.short.search(terms, rules.whole_terms):
            hits[text_idx, item_idx].append(start)

        for (text_idx, item_idx), starts in hits.items():
            item, cosine = self.items[item_idx], cosines.get((text_idx, item_idx))
            contexts = (
                terms.of_text(text_idx)[span]
                for span in _get_context_slices(starts, item.length)
            )
            overlaps = [
                leak
                for context in contexts
                for leak in rules.leaks_in(item, context.tolist())
            ]
            if overlaps:
                yield text_idx, self.ids[item_idx], cosine, item.length, *max(overlaps)


def _get_context_slices(starts: Iterable[int], item_length: int) -> list[slice]:
    """Return non-overlapping context windows around an item's candidate start offsets."""
    padding, spans = item_length // 2 + 2 * STRIDE, []
    for start in sorted(starts):
        span_start = max(start - padding, 0)
        if spans and span_start <= spans[-1].stop:
            span_start = spans.pop().start
        spans.append(slice(span_start, start + item_length + padding))
    return spans


def _count_terms(batches: Batches) -> Batches:
    for items in tasks.text_blocks(batches):
        yield pa.record_batch({"terms": Terms.of(items["text"]).counts})


@on_small_pages
def _search(
    blocks: Broadcast, rules: LeakRules, min_cosine: float, batches: Batches
) -> Batches:
    for docs in tasks.text_blocks(batches):
        terms, doc_ids = Terms.of(docs["text"]), docs["doc_id"].to_pylist()
        leaks = (
            leak
            for block in blocks.value
            for leak in block.leaks(terms, rules, min_cosine)
        )
        if rows := [(doc_ids[text_idx], *fields) for text_idx, *fields in leaks]:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=_LEAK_SCHEMA
            )
