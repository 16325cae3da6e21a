import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridshade.llm import near_duplicates, queries, sql, tasks
from gridshade.llm.components import connected_components
from gridshade.llm.group_links import find_spanning_links
from gridshade.llm.minhash import MinHash
from gridshade.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    as_arrow,
    documents,
    apply_random_edits,
    generate_text,
    run_sql,
    table,
    create_documents_with_ignored_rows,
)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(bits)
    for n_shared, n_unique in [(0, 50), (60, 10), (6, 1)]:
        estimates = []
        for _ in range(200):
            hashes = rng.integers(0, 2**64, n_shared + 2 * n_unique, np.uint64)
            signatures = minhash.sketches([hashes[:-n_unique], hashes[n_unique:]])[
                1
            ].view(np.uint64)
            estimates += [*minhash.estimate(signatures[0], signatures[1:])]
        assert signatures[0].nbytes == bits * 256 // 8
        assert np.mean(estimates) == pytest.approx(
            n_shared / (n_shared + 2 * n_unique), abs=0.015
        )
        assert not n_shared or min(estimates) > minhash.least_estimate


@pytest.mark.parametrize("task_edges", [20, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, task_edges):
    chain = random.Random(15).sample(range(100), 100)
    edges = [*zip(chain, chain[1:], strict=False), *((250, n) for n in range(200, 300))]
    edges += [(-1, -2), (-2, -1), (500, 500)]
    components_df = connected_components(
        table(spark, edges, a=pa.int64(), b=pa.int64()), task_edges
    )
    expected = (
        {-1: -2, -2: -2} | dict.fromkeys(chain, 0) | dict.fromkeys(range(200, 300), 200)
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_large_matching_group_needs_about_one_comparison_per_member(spark):
    group_size = 20_000
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(_rows):
        def find_matches(_row, candidates):
            comparisons.add(len(candidates))
            return candidates

        return find_matches

    members = spark.range(group_size).toDF("doc_id")
    members = members.selectExpr("*", "1L AS group", "1 AS weight", "0 AS lead")
    components_df = connected_components(
        find_spanning_links(members, make_matcher, chunk_weight=500)
    )
    assert components_df.groupBy("component").count().collect() == [(0, group_size)]
    assert comparisons.value < 1.1 * group_size


def test_unmatched_members_are_compared_only_with_leaders(spark):
    group_size = 4000
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(rows):
        ids = rows["doc_id"].to_numpy()

        def find_matches(row, candidates):
            comparisons.add(len(candidates))
            has_leader = np.minimum(ids[candidates], ids[row]) < 5
            return candidates[
                has_leader & (ids[candidates] + ids[row] == group_size - 1)
            ]

        return find_matches

    members = spark.range(group_size).toDF("doc_id")
    members = members.selectExpr(
        "*", "1L AS group", "1 AS weight", "4 - doc_id AS lead"
    )
    components_df = connected_components(
        find_spanning_links(members, make_matcher, chunk_weight=50)
    )
    assert dict(components_df.filter("node > 4").collect()) == {
        group_size - 1 - n: n for n in range(5)
    }
    assert comparisons.value < 50 * group_size


def test_templated_pages_scale_linearly_without_losing_links(spark, monkeypatch):
    def make_page(doc_id, n_unique_words):
        return " ".join(
            [*map(str, range(160)), *(f"w{doc_id}x{n}" for n in range(n_unique_words))]
        )

    def map_groups_spy(df, *args):
        shingle_set_counts.append(df.count() if "shingles" in df.columns else 0)
        return original_map_groups(df, *args)

    # Two pages are linked if they have at most 52 non-template words combined.
    unique_word_counts = {0: 20, 1: 32, 2: 30, 3: 33} | dict.fromkeys(
        range(4, 1500), 40
    )
    pages = [
        (doc_id, make_page(doc_id, count))
        for doc_id, count in unique_word_counts.items()
    ]
    shingle_set_counts = []
    original_map_groups = tasks.map_groups
    monkeypatch.setattr(tasks, "map_groups", map_groups_spy)
    docs = documents(spark, [*pages, (2000, make_page(700, 39))])
    dropped_df = find_near_duplicate_groups(docs, chunk_documents=100).filter(
        "NOT kept"
    )
    assert dict(dropped_df.select("doc_id", "component_id").collect()) == {
        1: 0,
        2: 0,
        2000: 700,
    }
    assert sum(shingle_set_counts) < 1.2 * len(pages)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(16)
    base, revision, passage = (
        generate_text(rng, 150),
        generate_text(rng, 120),
        generate_text(rng, 70),
    )
    corpus = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(90)]
    corpus += [(revision := apply_random_edits(rng, revision, 3)) for _ in range(40)]
    corpus += [
        f"{passage} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(60)
    ]
    shared_prefix_texts = [f"{passage} {generate_text(rng, 45)}" for _ in range(400)]
    corpus += [
        *shared_prefix_texts,
        *(apply_random_edits(rng, text, 3) for text in shared_prefix_texts[:60]),
    ]
    # The first pair shares six of seven shingles, exactly the threshold. The second is just below.
    corpus += ["a b c d e f g h i j k", "A B C D E F G H I J x"]
    corpus += ["l m n o p q r s t u", "l m n o p q r s t x"]
    long_text = generate_text(rng, 30_000)
    corpus += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        "É x",
        "é x",
        "ONE",
        "one one",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-100, 1000), len(corpus)), corpus, strict=True))


@pytest.mark.parametrize("chunk_documents", [12, 1000])
def test_groups_match_brute_force(spark, texts, chunk_documents, monkeypatch):
    regroup_spy = Mock(wraps=near_duplicates._by_rare_shingles)
    monkeypatch.setattr(near_duplicates, "_by_rare_shingles", regroup_spy)
    groups_df = find_near_duplicate_groups(
        create_documents_with_ignored_rows(spark, texts),
        chunk_documents=chunk_documents,
    )
    assert_same_rows(
        groups_df, run_sql(sql.statement("near_duplicates"), as_arrow(texts))
    )
    assert regroup_spy.called == (chunk_documents == 12)


def test_no_links_are_lost_when_all_documents_share_one_lsh_bucket(spark, texts):
    class SingleBucketMinHash(MinHash):
        def sketches(self, sets):
            return np.zeros((len(sets), 1), np.uint64), super().sketches(sets)[1]

    groups_df = find_near_duplicate_groups(
        documents(spark, texts.items()), SingleBucketMinHash(), chunk_documents=60
    )
    assert_same_rows(
        groups_df, run_sql(sql.statement("near_duplicates"), as_arrow(texts))
    )


def test_query_matches_reference_sql(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql(sql.statement("near_duplicates"), docs)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_documents_with_ignored_rows(
        spark, {3: "a b", 2: "x", 5: "A  B", 6: None, 7: None}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (2, "x"),
        (3, "a b"),
        (6, None),
        (7, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
