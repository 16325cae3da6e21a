import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridshade.llm import quality
from gridshade.llm.corpus import read_table
from gridshade.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
    split_words,
)

UPPERCASE_RULES = DecisionList((Rule((Condition("upper_share", True, 0.5),), 9, 0),))


def compute_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_fresh_words": sum(
            len(set(words[n : n + 200])) for n in range(0, len(words), 200)
        ),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_text_stats_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "a ",
        "A ",
        "b ",
        "ab\n",
        "\n",
        " \n",
        "a\r\n",
        "#<",
        "😀",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    unique_words = [f"w{n}" for n in range(45)]
    texts += [
        " ".join(unique_words + unique_words[:5]),
        " ".join(unique_words[:44] + unique_words[:5]),
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 200_000), "same " * 100_000]
    results = index_by_id(
        quality.evaluate_quality(documents(spark, enumerate(texts)), DecisionList())
    )
    for doc_id, text in enumerate(texts):
        assert compute_text_stats(text).items() <= results[doc_id].items()
        assert results[doc_id]["kept"] != results[doc_id]["base_failed"]
    assert [results[doc_id]["kept"] for doc_id in (300, 301)] == [True, False]


def test_sequential_covering_finds_a_conjunction_and_ignores_noise(spark):
    rng = np.random.default_rng(6)

    def generate_examples(size):
        features = dict(zip("abcd", rng.random((4, size)), strict=True))
        return features, (features["a"] > 0.9) | (
            (features["b"] > 0.6) & (features["c"] <= 0.3)
        )

    features, labels = generate_examples(3000)
    rules = learn_decision_list(features, labels ^ (rng.random(3000) < 0.03))
    assert (
        len(rules.rules) <= 4 and max(len(rule.conditions) for rule in rules.rules) >= 2
    )
    assert DecisionList.from_json(rules.to_json()) == rules

    features, labels = generate_examples(2000)
    holdout_df = spark.createDataFrame(pa.table({**features, "truth": labels}))
    matched = rules.first_match({name: F.col(name) for name in features}).isNotNull()
    assert holdout_df.filter(matched != F.col("truth")).count() < 40
    assert not learn_decision_list(features, rng.random(2000) < 0.1).rules


def test_broad_rule_is_refined_to_avoid_false_positives():
    rng = np.random.default_rng(20)
    category = np.repeat(["plain", "short", "junk", "short junk"], [3000, 30, 600, 60])
    is_junk, is_short = (
        np.char.find(category, word) >= 0 for word in ("junk", "short")
    )
    noise = rng.random((3, len(category)))
    features = {
        "marks": (category != "plain") + noise[0],
        "length": ~is_short + noise[1],
        "capitals": (category == "short junk") + noise[2],
    }
    rules = learn_decision_list(features, is_junk).rules
    assert (
        sum(rule.wrong for rule in rules) <= 2
        and sum(rule.right for rule in rules) >= 655
    )


def test_rejected_by_reports_first_matching_rule(spark):
    short_text_rule = Rule((Condition("n_words", False, 50),), 1, 0)
    text = generate_text(random.Random(7), 30)
    docs = documents(spark, [(0, text.upper()), (1, text)])
    results = index_by_id(
        quality.evaluate_quality(
            docs, DecisionList((*UPPERCASE_RULES.rules, short_text_rule))
        )
    )
    assert [results[n]["rejected_by"] for n in (0, 1)] == [
        "upper_share > 0.5",
        "n_words <= 50",
    ]


def test_learned_rules_generalize_to_holdout_set(spark, sample_dir, capsys):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    evaluated_df = quality.evaluate_quality(docs, rules)
    holdout_df = evaluated_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = F.col("kept") == (F.col("quality") == 1)
    assert holdout_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97
    evaluated_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def learn_rules(spark, good_texts, bad_texts):
    label_rows = enumerate([1] * len(good_texts) + [0] * len(bad_texts))
    labels = table(spark, label_rows, doc_id=pa.int64(), quality=pa.int32())
    return quality.learn_quality_rules(
        documents(spark, enumerate([*good_texts, *bad_texts])), labels
    )


def test_no_rules_are_learned_from_documents_failing_base_rules(spark):
    rng = random.Random(21)
    repetitive_texts = [f"{generate_text(rng, 30)} " * 2 for _ in range(20)]
    short_texts = [generate_text(rng, 6) for _ in range(20)]
    assert not learn_rules(
        spark,
        [generate_text(rng, 60) for _ in range(60)],
        repetitive_texts + short_texts,
    ).rules


def test_keyword_stuffing_rule_does_not_reject_long_texts(spark):
    rng = random.Random(22)

    def generate_stuffed_text():
        return " ".join(rng.choices(generate_text(rng, 30).split(), k=200))

    rules = learn_rules(
        spark,
        [generate_text(rng, 200) for _ in range(60)],
        [generate_stuffed_text() for _ in range(20)],
    )
    holdout_df = documents(
        spark, [(0, generate_text(rng, 100_000)), (1, generate_stuffed_text())]
    )
    results = index_by_id(quality.evaluate_quality(holdout_df, rules))
    assert (
        results[0]["kept"]
        and results[1]["rejected_by"]
        and not results[1]["base_failed"]
    )


def test_duplicate_and_null_rows_are_evaluated_independently_and_keep_columns(spark):
    good_text = generate_text(random.Random(8), 40)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, good_text.upper()),
        (3, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    filtered_df = quality.drop_low_quality_documents(docs, UPPERCASE_RULES)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}

    labels = [(1, 1), (1, 1), (2, None), (None, 0), (9, 0)]
    labels = table(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    assert quality.learn_quality_rules(docs, labels) == DecisionList()
    assert quality.learn_quality_rules(docs.limit(0), labels) == DecisionList()
    assert quality.evaluate_quality(docs.limit(0), UPPERCASE_RULES).isEmpty()
