"""Filter out low-quality documents with two fixed rules and a decision list learnt from labels.

Rules are evaluated row by row in one scan, using only Spark expressions. Every row is evaluated
independently, including duplicates and rows with a null `doc_id`. A null or empty text has no words
and is rejected. Texts are never truncated, other columns are ignored, and empty input produces
empty output.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.llm import text_statistics
from gridshade.llm.corpus import let
from gridshade.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
) -> DecisionList:
    """Fit a decision list that predicts `quality` 0 for documents that pass the fixed rules.

    The fixed rules come first, so the examples they reject are excluded from training. Including
    them would only add approximations of the fixed rules, which also reject good texts.

    Labels with a null field or no matching document are ignored. If an id has several labels, the
    lowest is used. Unless both classes are present, the list is empty and only fixed rules apply.

    Args:
        max_examples: maximum number of labelled documents to broadcast and train on. If there are
            more, those with the smallest id hashes are sampled.
        min_precision: minimum fraction of bad documents among those that a rule rejects.
    """
    sample = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features = text_statistics.features(F.col("counts"))
    examples = sorted(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "bad", text_statistics.counts("text").alias("counts"))
        .groupBy("doc_id", "bad")
        .agg(F.max("counts").alias("counts"))
        .filter(~_fails_fixed_rules(F.col("counts")))
        .select("doc_id", "bad", *features.values())
        .collect()
    )
    training_data = (
        np.array([row[1:] for row in examples], float).reshape(-1, len(features) + 1).T
    )
    return learn_decision_list(
        dict(zip(features, training_data[1:], strict=True)),
        training_data[0] == 1,
        min_precision,
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, text counts, `base_failed`, `kept` and `rejected_by` rule."""
    return docs.select("doc_id", F.inline(F.array(_evaluate_rules(rules))))


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return docs.filter(_evaluate_rules(rules)["kept"])


def _fails_fixed_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _evaluate_rules(rules: DecisionList) -> Column:
    def apply_rules(counts: Column) -> Column:
        base_failed = _fails_fixed_rules(counts)
        matched_rule = rules.first_match(text_statistics.features(counts))
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & matched_rule.isNull())
            .withField("rejected_by", matched_rule)
        )

    return let(text_statistics.counts("text"), apply_rules)
