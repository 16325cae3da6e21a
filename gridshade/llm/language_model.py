"""Train a trigram model on a whole corpus and score texts with it.

No n-gram is pruned, so the model grows with the corpus. It is stored as a directory of Elias-Fano
tries, each built by one task. Scoring shuffles trigrams to their shards instead of broadcasting
the model.

Edge cases in both training and scoring: a null text is treated as empty and has only the end
token; rows with a null `doc_id` are dropped; duplicate IDs keep the greatest text; other columns
are ignored. A model trained on an empty corpus scores every text as 0.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade import scratch
from gridshade.llm import packets, shared_counts, tasks
from gridshade.llm.corpus import get_document_texts
from gridshade.llm.files import atomic_file, open_file, require_empty_dir
from gridshade.llm.lexicon import (
    COMMON_SHARE,
    END_TOKEN,
    Lexicon,
    shard_among,
    tokenize,
)
from gridshade.llm.memory import on_small_pages
from gridshade.llm.ngram_trie import TrieNodes, Trie, Trigrams, write_trie
from gridshade.llm.relays import ShardRouter
from gridshade.llm.tasks import Batches, GroupFunction
from gridshade.llm.word_arrays import (
    stable_argsort,
    hash_columns,
    factorize,
    run_start_mask,
)

_RECORD_TYPES = (np.uint64, np.uint32, np.uint32, np.int64)
# Querying several tries in one task lets it pre-aggregate per-document scores before the shuffle.
_TRIES_PER_TASK = 4
# Processing this many bytes of query packets at once uses less memory than building a trie.
_QUERY_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trigram language model stored in `folder`."""

    folder: str

    def lexicon(self) -> Lexicon:
        """Load the model's common words and corpus statistics."""
        return Lexicon.load(self._lexicon_path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document.

        Returns:
            `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` (log10 probability
            under the add-one unigram model), `score` (under the trigram model) and `perplexity`.
        """
        queries = (
            _build_route(self.lexicon())
            .send(get_document_texts(docs), self._questions)
            .withColumn("task", F.floor(F.col("shard") / _TRIES_PER_TASK))
            # Any task can open any trie, so Spark may split partitions skewed by a hot n-gram.
            .hint("rebalance", "task")
            .sortWithinPartitions("shard")
        )
        partial_scores = tasks.map_batches(
            queries,
            self._answers,
            "doc_id long, n_tokens long, n_known long, base_score double, score double",
        )
        return (
            partial_scores.groupBy("doc_id")
            .agg(*(F.sum(name).alias(name) for name in partial_scores.columns[1:]))
            .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
        )

    @staticmethod
    def train(
        docs: DataFrame,
        folder: str,
        shard_tokens: int = 1_200_000,
        min_shards: int = 64,
    ) -> "LanguageModel":
        """Count all trigrams in `docs` and write the smoothed model to an empty shared directory.

        Args:
            shard_tokens: training tokens per trie; building a trie takes about 200 bytes per token.
            min_shards: minimum number of tries, to preserve parallelism on a small corpus.
        """
        require_empty_dir(folder)
        spark = docs.sparkSession
        model = LanguageModel(folder)
        texts = get_document_texts(docs)
        lexicon = _build_lexicon(texts, shard_tokens, min_shards)
        lexicon.save(model._lexicon_path)

        all_shards = spark.range(lexicon.shards).select(
            F.col("id").cast("int").alias("shard")
        )

        def write_by_shard(
            df: DataFrame, shard_fn: GroupFunction, schema: str, path: str
        ) -> None:
            df = df.unionByName(all_shards, allowMissingColumns=True)
            with tasks.shuffles_freed(spark):
                tasks.map_shards(df, lexicon.shards, shard_fn, schema).write.parquet(
                    path
                )

        trigram_counts = _build_route(lexicon).send(texts, model._count_trigrams)
        with scratch.temporary_folder(spark, "trigram-counts") as work_dir:
            sum_shard = partial(model._sum_shard, work_dir, shard_tokens)
            write_by_shard(
                trigram_counts, sum_shard, shared_counts.SCHEMA, f"{work_dir}/offered"
            )
            partial_counts = spark.read.schema(shared_counts.SCHEMA).parquet(
                f"{work_dir}/offered"
            )
            write_by_shard(
                shared_counts.aggregate_counts(partial_counts, model._lexicon_path),
                partial(
                    model._build_trie,
                    work_dir,
                    shared_counts.counts_of_counts(partial_counts),
                ),
                "shard long, trigrams long, bytes long",
                f"{folder}/manifest",
            )
        return model

    @property
    def _lexicon_path(self) -> str:
        return f"{self.folder}/lexicon.parquet"

    def _trie_path(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard:08d}.arrow"

    @on_small_pages
    def _count_trigrams(self, batches: Batches) -> Iterator[list[np.ndarray]]:
        lexicon = self.lexicon()
        for block in tasks.text_blocks(batches):
            trigrams, _ = lexicon.trigrams(block["text"])
            records = _sum_trigram_counts(
                [*trigrams, np.ones(len(trigrams.middle), np.int64)]
            )
            yield _sort_by_rarity(lexicon, records)

    @on_small_pages
    def _sum_shard(
        self, work_dir: str, shard_tokens: int, key: tuple[int], batches: Batches
    ) -> Batches:
        records = [np.empty(0, dtype) for dtype in _RECORD_TYPES]
        merge_threshold = shard_tokens
        for block in tasks.text_blocks(
            (batch.drop_null() for batch in batches), "packet"
        ):
            new_records = packets.unpack(block, _RECORD_TYPES)
            records = [
                np.concatenate(pair) for pair in zip(records, new_records, strict=True)
            ]
            if len(records[0]) > merge_threshold:
                records = _sum_trigram_counts(records)
                merge_threshold = max(merge_threshold, 2 * len(records[0]))
        records = _sum_trigram_counts(records)
        lexicon = self.lexicon()
        trigrams = Trigrams(*records[:3])
        nodes = TrieNodes(trigrams, records[3], lexicon.is_start(trigrams.middle))
        # Records compress much better when sorted in trie order.
        order = stable_argsort(nodes.bigram)
        _save_records(
            _records_path(work_dir, *key), [column[order] for column in records]
        )
        yield from shared_counts.offer(lexicon, *key, nodes)

    @on_small_pages
    def _build_trie(
        self,
        work_dir: str,
        counts_of_counts: np.ndarray,
        key: tuple[int],
        batches: Batches,
    ) -> Batches:
        *columns, counts = _load_records(_records_path(work_dir, *key))
        lexicon = self.lexicon()
        trigrams = Trigrams(*columns)
        size_bytes = write_trie(
            self._trie_path(*key),
            trigrams,
            counts,
            lexicon.unigram,
            lexicon.is_start(trigrams.middle),
            lexicon.word_of,
            shared_counts.read_shard_counts(batches),
            counts_of_counts,
        )
        yield pa.record_batch(
            {"shard": key, "trigrams": [len(counts)], "bytes": [size_bytes]}
        )

    @on_small_pages
    def _questions(self, batches: Batches) -> Iterator[list[np.ndarray]]:
        lexicon = self.lexicon()
        for block in tasks.text_blocks(batches):
            trigrams, lengths = lexicon.trigrams(block["text"])
            yield _sort_by_rarity(
                lexicon, [*trigrams, np.repeat(block["doc_id"].to_numpy(), lengths)]
            )

    @on_small_pages
    def _answers(self, batches: Batches) -> Batches:
        lexicon = self.lexicon()
        for (shard,), queries in tasks.groups(batches, ["shard"]):
            trie = Trie(self._trie_path(shard))
            for block in tasks.text_blocks(queries, "packet", _QUERY_BYTES):
                *trigrams, doc_ids = packets.unpack(block, _RECORD_TYPES)
                yield _compute_partial_scores(
                    lexicon, trie, Trigrams(*trigrams), doc_ids
                )


def _build_lexicon(texts: DataFrame, shard_tokens: int, min_shards: int) -> Lexicon:
    counts = tasks.write_down(
        tasks.map_batches(texts, _count_words_in_batches, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        "word-counts",
    )
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    min_count = math.ceil(n_tokens * COMMON_SHARE)
    is_end = F.col("word") == int(END_TOKEN.view(np.int64)[0])
    common = counts.filter((F.col("count") >= min_count) | is_end).toArrow()
    words, first_indices = np.unique(
        np.concatenate([common["word"].to_numpy().view(np.uint64), END_TOKEN]),
        return_index=True,
    )
    return Lexicon(
        common=words,
        common_counts=np.append(common["count"].to_numpy(), 0)[first_indices],
        tokens=n_tokens,
        distinct_tokens=vocab_size,
        shards=max(min_shards, math.ceil(n_tokens / shard_tokens)),
        variant_tokens=max(min_count, math.ceil(shard_tokens / 16)),
    )


@on_small_pages
def _count_words_in_batches(batches: Batches) -> Batches:
    for block in tasks.text_blocks(batches, size=4 * tasks.TEXT_BLOCK_BYTES):
        vocabulary, codes, _ = tokenize(block["text"])
        counts = np.bincount(codes)
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {"word": vocabulary[seen].view(np.int64), "count": counts[seen]}
        )


def _sum_trigram_counts(records: list[np.ndarray]) -> list[np.ndarray]:
    """Group records by trigram and sum their counts."""
    *trigrams, counts = records
    order = np.argsort(hash_columns(*trigrams))
    trigrams = [column[order] for column in trigrams]
    run_starts = np.flatnonzero(run_start_mask(*trigrams))
    return [
        *(column[run_starts] for column in trigrams),
        np.add.reduceat(counts[order], run_starts),
    ]


def _records_path(work_dir: str, shard: int) -> str:
    return f"{work_dir}/records/{shard:08d}.arrow"


def _save_records(path: str, records: list[np.ndarray]) -> None:
    batch = pa.record_batch(records, names=[*Trigrams._fields, "count"])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with atomic_file(path) as stream, pa.ipc.new_file(
        stream, batch.schema, options=options
    ) as writer:
        writer.write(batch)


def _load_records(path: str) -> list[np.ndarray]:
    with open_file(path) as source:
        reader = pa.ipc.open_file(
            source, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        return [column.to_numpy() for column in reader.get_batch(0).columns]


def _build_route(lexicon: Lexicon) -> ShardRouter:
    return ShardRouter(
        _RECORD_TYPES, lexicon.shards, partial(shard_among, lexicon.shards)
    )


def _sort_by_rarity(lexicon: Lexicon, records: list[np.ndarray]) -> list[np.ndarray]:
    """Sort trigram records by which of their words are rare, to improve compression."""
    mask = sum(
        lexicon.is_common(words).view(np.uint8) << i
        for i, words in enumerate(records[:3])
    )
    order = np.argsort(mask, kind="stable")
    return [column[order] for column in records]


def _compute_partial_scores(
    lexicon: Lexicon, trie: Trie, trigrams: Trigrams, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Compute one trie's contribution to each document's token counts and scores.

    When a word backs off to its unigram, that term is added wherever the word's count is available:
    immediately for a common word, and for a rare word in the next trigram, where it is the middle.
    """
    lookup = trie.look_up(trigrams)
    base_score = np.log10(lexicon.unigram(trigrams.middle, lookup.middle_count))
    is_common_backoff = lookup.backed_off & lexicon.is_common(trigrams.after)
    is_rare_backoff = ~lexicon.is_common(trigrams.middle) & ~lookup.pair_seen
    score = lookup.log_probability + lookup.next_backoff + is_rare_backoff * base_score
    score[is_common_backoff] += np.log10(
        lexicon.unigram(trigrams.after[is_common_backoff], 0)
    )
    is_known = lexicon.counts(trigrams.middle, lookup.middle_count) > 0
    unique_ids, doc_codes = factorize(doc_ids)
    return pa.record_batch(
        {
            "doc_id": unique_ids,
            "n_tokens": np.bincount(doc_codes),
            "n_known": np.bincount(doc_codes[is_known], minlength=len(unique_ids)),
            "base_score": np.bincount(doc_codes, base_score),
            "score": np.bincount(doc_codes, score),
        }
    )
