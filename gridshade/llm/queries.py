"""Run the corpus operators with production settings on the tables in a data directory."""

import os
import zlib
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import cycle, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade import scratch
from gridshade.llm import decontamination, licenses, quality, tasks
from gridshade.llm.corpus import read_table, split_words
from gridshade.llm.html_extraction import extract_main_text
from gridshade.llm.language_model import LanguageModel
from gridshade.llm.license_model import default_license_model
from gridshade.llm.line_dedup import drop_repeated_lines
from gridshade.llm.mix_plan import Source
from gridshade.llm.mixing import MixResult, mix_sources
from gridshade.llm.near_duplicates import find_near_duplicate_groups
from gridshade.llm.source_divergence import divergence_audit
from gridshade.llm.substring_dedup import remove_repeated_passages
from gridshade.llm.tasks import Batches
from gridshade.llm.token_store import TokenStore, write_tokens
from gridshade.llm.warc import write_archive

FOLDS, HELD_OUT_FOLD = 7, 2
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six of seven folds and return every document's log10 probability."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = LanguageModel.train(
        docs.filter(~held_out), scratch.new_scratch_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon().tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back and return their offsets and checksums."""
    return compute_token_checksums(
        store_tokens(read_table(spark, data_dir, "documents"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learnt rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    mix = build_training_mix(read_table(spark, data_dir, "documents"))
    join_condition = F.col("sources")[0].eqNullSafe(F.col("source"))
    return mix.documents.join(F.broadcast(mix.sources), join_condition).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence family declared in each document, or "unknown"."""
    docs = read_table(spark, data_dir, "documents")
    paragraphs = licenses.classify_license_paragraphs(docs, default_license_model())
    return licenses.aggregate_document_licenses(docs, paragraphs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and report the matching items."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents.

    Return each document's total and removed word counts, and a SHA-256 of the remaining words.
    """
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(
        pages, scratch.new_scratch_path(spark, "archive"), datetime.now(UTC)
    )
    return archive.records(payloads=False)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in earlier documents.

    Return each document's total and dropped line counts, and a SHA-256 of the remaining text.
    """
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the others in its language, and its ten marker terms."""
    return divergence_audit(read_table(spark, data_dir, "documents"))


def build_training_mix(docs: DataFrame) -> MixResult:
    """Build a training mix with a budget of 1.5 times the corpus size.

    Sources are assigned the weights 5, 2 and 1 in round-robin order and capped at two epochs.
    """
    return mix_sources(docs, _assign_round_robin_weights, BUDGET_SHARE, MAX_EPOCHS)


def store_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> TokenStore:
    """Tokenize documents and write them to `folder`, which defaults to a scratch directory.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    folder = folder or scratch.new_scratch_path(docs.sparkSession, "tokens")
    return write_tokens(docs, folder, tokenizer_path, END_ID)


def compute_token_checksums(store: TokenStore) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and the CRC-32 of the ids as little-endian int32."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return tasks.map_batches(store.documents(), _compute_checksums, schema)


def _assign_round_robin_weights(sources: Sequence[Source]) -> dict[Source, float]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        id_lists = batch["token_ids"]
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        crcs = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "ids_crc32": pa.array(crcs, pa.int64()),
            }
        )
