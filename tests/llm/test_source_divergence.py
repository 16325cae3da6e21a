import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridshade.llm import queries, sql
from gridshade.llm.k2_tree import K2Tree, SparseRows, compute_row_distances
from gridshade.llm.source_divergence import divergence_audit
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    add_conflicting_columns,
    generate_text,
    run_sql,
    table,
)


def create_documents_df(spark, rows):
    return table(spark, rows, lang=pa.string(), source=pa.string(), text=pa.string())


def as_rows(matrix, defaults, depth):
    tree = K2Tree.of(*np.nonzero(matrix), matrix[matrix != 0], depth)
    return SparseRows(K2Tree.unpacked(tree.packed_bits(), tree.values), defaults)


def squared_gap(p, q):
    return (p - q) ** 2 + 1


def brute_force(rows, min_documents):
    sources_by_lang = defaultdict(lambda: defaultdict(list))
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        sources_by_lang[lang or ""][source or ""].append(terms)
    for lang, sources in sources_by_lang.items():
        lang_texts = [terms for texts in sources.values() for terms in texts]
        doc_freqs = Counter(term for terms in lang_texts for term in set(terms))
        vocabulary = [
            term for term, doc_freq in doc_freqs.items() if doc_freq >= min_documents
        ]
        q, p = compute_term_distribution(lang_texts, vocabulary), {
            name: compute_term_distribution(texts, vocabulary)
            for name, texts in sources.items()
        }
        for source, source_dist in p.items():
            source_terms = {term for terms in sources[source] for term in terms}
            other_sources = p.keys() - {source}
            pair_distances = {
                name: sum(
                    chi_square_term(source_dist[t], p[name][t]) for t in vocabulary
                )
                for name in other_sources
            }
            term_scores = {
                t: chi_square_term(source_dist[t], q[t])
                for t in vocabulary
                if t in source_terms and source_dist[t] > q[t]
            }
            for part, scores, top_k in (
                ("pair", pair_distances, None),
                ("term", term_scores, 10),
            ):
                ranked_items = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )
                for rank, item in enumerate(ranked_items[:top_k], 1):
                    yield lang, source, part, item, scores[item], rank


def compute_term_distribution(texts, vocabulary):
    counts = Counter(term for terms in texts for term in terms)
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def chi_square_term(p, q):
    return (p - q) ** 2 // (p + q)


def test_k2_tree_stores_child_bits_only_for_non_empty_quadrants():
    tree = K2Tree.of(np.array([3, 0, 0]), np.array([2, 1, 0]), np.array([9, 8, 7]), 2)
    assert "".join(map(str, tree.bits.astype(int))) == "1" + "1001" + "1100" + "0010"
    assert tree.values.tolist() == [7, 8, 9]


@given(
    st.integers(1, 9),
    st.integers(1, 9),
    st.integers(0, 16),
    st.sampled_from([0, 0.05, 0.4, 1]),
)
def test_sparse_row_distances_match_dense_computation(
    left_height, right_height, width, density
):
    rng = np.random.default_rng(width)
    operands = []
    for height in (left_height, right_height):
        matrix = rng.integers(1, 50, (height, width)) * (
            rng.random((height, width)) < density
        )
        defaults = rng.integers(1, 9, height)
        operands.append(
            (as_rows(matrix, defaults, 4), np.where(matrix, matrix, defaults[:, None]))
        )
    for (left, left_dense), (right, right_dense) in (
        (operands[0], operands[1]),
        (operands[0], operands[0]),
    ):
        expected = squared_gap(left_dense[:, None], right_dense).sum(axis=2)
        assert np.array_equal(
            compute_row_distances(left, right, width, 4, squared_gap), expected
        )


def test_row_distances_do_not_traverse_empty_quadrants():
    width, evaluation_counts = 10**9, []
    tree = K2Tree.of(np.array([0]), np.array([width - 1]), np.array([5]), 30)
    rows = SparseRows(tree, np.array([1, 3]))

    def distance_spy(p, q):
        evaluation_counts.append(np.broadcast(p, q).size)
        return (p - q) ** 2

    assert (
        compute_row_distances(rows, rows, width, 30, distance_spy)[0, 1]
        == 4 * (width - 1) + 4
    )
    assert sum(evaluation_counts) < 10


@pytest.mark.parametrize(("min_documents", "tile_side"), [(10, 1000), (2, 7)])
def test_divergence_audit_matches_brute_force(spark, min_documents, tile_side):
    rng = random.Random(13)
    sources = ["big"] * 15 + [f"s{i}" for i in range(25)] + [None, "", "￮", "😀"]
    rows = [
        (lang, rng.choice(sources), generate_text(rng, 9))
        for lang in ["en", "fr", None] * 130
    ]
    rows += [("en", "odd", text) for text in [*EDGE_CASE_TEXTS, "Ka-KA_ka9KA[É]é"] * 10]
    rows += [
        ("en", "long", generate_text(rng, 200_000)),
        ("fr", "twin", "ka lo"),
        ("fr", "twin2", "lo ka"),
    ]
    rows += [("en", f"mute{i}", "42!") for i in range(9)]
    rows += [("no terms", source, None) for source in "abc"] + [
        ("alone", "a", "ka ka lo")
    ] * 10
    docs = add_conflicting_columns(create_documents_df(spark, rows)).withColumns(
        dict.fromkeys(["term", "terms", "p", "rank", "place", "length"], F.lit("extra"))
    )
    audit_df = divergence_audit(
        docs.repartition(3), min_documents=min_documents, tile_side=tile_side
    )
    assert sorted(map(tuple, audit_df.collect())) == sorted(
        brute_force(rows, min_documents)
    )


def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql(sql.statement("source_divergence"), docs)
    assert_same_rows(queries.source_divergence(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert divergence_audit(create_documents_df(spark, [])).isEmpty()
