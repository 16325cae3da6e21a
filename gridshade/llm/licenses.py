"""Detect the licenses declared in documents using only native Spark expressions.

Each paragraph is reduced to the n-grams it shares with the model vocabulary. Most paragraphs have
none and are treated as unknown without scoring. The rest are scored by joining with the weights
table, whose size is fixed by the model. A predicted family is confirmed by aligning the paragraph
with that family's templates.

Edge cases: null or empty text has no license. Long texts are not truncated. Rows with a null
`doc_id` are dropped, and duplicate IDs resolve to the maximum text. Other columns are ignored.
Empty input produces empty output.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshade.llm.corpus import get_document_texts, let
from gridshade.llm.license_alignment import PATTERNS_TYPE, TemplateAligner
from gridshade.llm.license_model import (
    ARTICLES,
    MAX_NGRAM_LENGTH,
    NUMBER,
    NUMBER_PATTERN,
    LicenseModel,
)
from gridshade.llm.license_templates import UNKNOWN
from gridshade.operators.rows import with_computed_once

# A newline ends a paragraph unless the next line starts in lowercase, ignoring any comment prefix.
_PARAGRAPH_BREAK = r"\n(?![ \t#*/]*\p{Ll})"
# Predictions below this probability are not worth manual review.
_MIN_REPORTED_PROBABILITY = 0.25


def classify_license_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Classify paragraphs, returning one row per paragraph and candidate license family.

    Returns:
        `doc_id`, `paragraph` (zero-based), `family`, its `probability`, the paragraph's
        `unknown_probability`, `similarity` (see `TemplateAligner.similarity`) and `confirmed`,
        which is true when probability and similarity both meet their thresholds. With the
        defaults, a license name must match word for word to be confirmed.
    """
    spark = docs.sparkSession
    aligner = TemplateAligner(model.templates)
    paragraphs = get_document_texts(docs).select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    featurized = with_computed_once(
        paragraphs, grams=_extract_features(F.col("text"), model)
    )
    symbols = aligner.symbols(_terms(F.col("text")))
    weights = _build_lookup_table(spark, model.weights, "array<double>").toDF(
        "gram", "weights"
    )
    log_odds = [
        F.sum(F.col("weights")[i]) + bias for i, bias in enumerate(model.intercepts)
    ]
    *family_probs, unknown_prob = (1 / (1 + F.exp(-logit)) for logit in log_odds)
    scored = (
        with_computed_once(featurized.filter(F.size("grams") > 0), symbols=symbols)
        .withColumn("gram", F.explode("grams"))
        .join(F.broadcast(weights), "gram")
        .groupBy("doc_id", "paragraph", "symbols")
        .agg(
            F.array(*family_probs).alias("families"),
            unknown_prob.alias("unknown_probability"),
        )
    )

    probs_by_family = F.map_from_arrays(F.lit(list(model.classes[:-1])), "families")
    patterns = _build_lookup_table(spark, aligner.patterns(), PATTERNS_TYPE).toDF(
        "family", "patterns"
    )
    candidates = (
        scored.select("*", F.explode(probs_by_family).alias("family", "probability"))
        .withColumn(
            "probability", F.col("probability") * (1 - F.col("unknown_probability"))
        )
        .filter(F.col("probability") >= min(_MIN_REPORTED_PROBABILITY, min_probability))
        .join(F.broadcast(patterns), "family")
    )
    similarity = aligner.similarity(F.col("symbols"), F.col("patterns"))
    is_confirmed = (F.col("probability") >= min_probability) & (
        F.col("similarity") >= min_similarity
    )
    return with_computed_once(candidates, similarity=similarity).select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        "unknown_probability",
        "similarity",
        is_confirmed.alias("confirmed"),
    )


def aggregate_document_licenses(docs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Aggregate the output of `classify_license_paragraphs` to one row per document.

    Returns:
        `doc_id`; `license`, the most probable confirmed family (ties broken by earliest paragraph,
        then family name descending) or "unknown"; its `probability` and `similarity`; all
        confirmed `licenses`; and `n_unconfirmed`, the number of paragraphs with unconfirmed
        candidates, which warrant manual review.
    """
    is_confirmed = F.col("confirmed")
    ranking_key = F.struct("probability", -F.col("paragraph"), "family", "similarity")
    doc_licenses = paragraphs.groupBy("doc_id").agg(
        F.max(F.when(is_confirmed, ranking_key)).alias("best"),
        F.array_sort(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
            "licenses"
        ),
        F.size(F.collect_set(F.when(~is_confirmed, F.col("paragraph")))).alias(
            "n_unconfirmed"
        ),
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(doc_licenses, "doc_id", "left").select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.similarity",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.coalesce("n_unconfirmed", F.lit(0)).cast("long").alias("n_unconfirmed"),
    )


def _terms(paragraph: Column) -> Column:
    """Normalize and tokenize a paragraph, matching the tokenization in `license_model`."""
    normalized = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    numbers_masked = F.regexp_replace(normalized, NUMBER_PATTERN, f" {NUMBER} ")
    terms = F.regexp_extract_all(numbers_masked, F.lit(r"[\p{L}\p{N}]+"), 0)
    return reduce(F.array_remove, ARTICLES, terms)


def _extract_features(paragraph: Column, model: LicenseModel) -> Column:
    """Extract a paragraph's distinct in-vocabulary n-grams. Each contains a unigram feature."""
    unigrams = [ngram for ngram in model.weights if " " not in ngram]
    # (backward offset, length) of every n-gram window that covers a given term.
    windows = [
        (offset, length)
        for length in range(1, MAX_NGRAM_LENGTH + 1)
        for offset in range(length)
    ]

    def extract_ngrams(terms: Column) -> Column:
        def get_ngrams_at(term: Column, i: Column) -> Column:
            spans = (
                F.slice(terms, F.greatest(i + 1 - offset, F.lit(1)), n)
                for offset, n in windows
            )
            return F.when(
                term.isin(unigrams),
                F.array(*(F.array_join(span, " ") for span in spans)),
            )

        ngrams = F.array_distinct(
            F.flatten(F.array_compact(F.transform(terms, get_ngrams_at)))
        )
        return F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))

    return let(_terms(paragraph), extract_ngrams)


def _build_lookup_table(
    spark: SparkSession, mapping: dict, value_type: str
) -> DataFrame:
    """Convert a dict to a key-value DataFrame, building the rows in the JVM."""
    parsed = F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return spark.range(1, numPartitions=1).select(F.explode(parsed))
