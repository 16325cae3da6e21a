import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridshade.llm import mix_plan, queries
from gridshade.llm.min_cost_flow import FlowNetwork
from gridshade.llm.mixing import mix_sources
from tests.llm.texts import index_by_id, add_conflicting_columns, table

NODE, SMALL = st.integers(0, 3), st.integers(0, 2)


@given(st.lists(st.tuples(NODE, NODE, SMALL, st.integers(0, 5)), max_size=6))
def test_min_cost_max_flow_matches_brute_force(arcs):
    def compute_net_outflow(flows, node):
        signs = ((tail == node) - (head == node) for tail, head, *_ in arcs)
        return sum(flow * sign for flow, sign in zip(flows, signs, strict=True))

    def compute_objective(flows):
        return compute_net_outflow(flows, 0), -sum(
            f * arc[3] for f, arc in zip(flows, arcs, strict=True)
        )

    network = FlowNetwork()
    arc_ids = [network.add_arc(*arc) for arc in arcs]
    network.solve(0, 3)
    candidates = product(*(range(arc[2] + 1) for arc in arcs))
    optimum = max(
        compute_objective(flows)
        for flows in candidates
        if not compute_net_outflow(flows, 1) and not compute_net_outflow(flows, 2)
    )
    assert compute_objective([network.flow(arc_id) for arc_id in arc_ids]) == optimum


def test_excess_is_redistributed_until_all_targets_are_within_limits():
    weights = {"a": 5, "b": 2, "c": 1, None: 0}
    limits = {"a": 20, "b": 50, "c": 500, None: 9}
    targets = mix_plan.compute_capped_targets(Fraction(120), weights, limits)
    assert targets == {"a": 20, "b": 50, "c": 50, None: 0}


def test_shared_documents_are_allocated_to_avoid_upsampling():
    sizes = {("a",): 100, ("a", "b"): 100, ("b",): 400}
    assert mix_plan.allocate_words(sizes, {"a": 200, "b": 200}, 3) == {
        ("a",): [100],
        ("a", "b"): [100, 0],
        ("b",): [200],
    }


def test_many_overlapping_patterns_need_one_shortest_path_search_per_cost(monkeypatch):
    rng = random.Random(5)
    source_names = [f"s{index:02}" for index in range(20)]
    patterns = (
        tuple(sorted(rng.sample(source_names, rng.randrange(1, 8))))
        for _ in range(4000)
    )
    sizes = {pattern: rng.randrange(1, 10_000) for pattern in patterns}
    quotas = {
        name: sum(sizes.values()) * rng.randrange(4, 13) // 100 for name in source_names
    }
    search_calls = []
    original_distances = FlowNetwork._distances
    monkeypatch.setattr(
        FlowNetwork,
        "_distances",
        lambda *args: search_calls.append(args) or original_distances(*args),
    )

    allocated_words = Counter()
    for pattern, word_counts in mix_plan.allocate_words(sizes, quotas, 2).items():
        assert sum(word_counts) <= 2 * sizes[pattern]
        allocated_words.update(dict(zip(pattern, word_counts, strict=True)))
    assert allocated_words == quotas
    assert len(search_calls) <= 9


def create_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def test_sources_meet_targets_regardless_of_partitioning(spark, tmp_path):
    rng = random.Random(9)
    source_names = ["Z", "a", "é", "😀", None]
    sources = rng.choices(source_names, [1, 3, 30, 2, 8], k=7000)
    rows = [
        (n, "w " * rng.randrange(1, 60), source) for n, source in enumerate(sources)
    ]
    rows += [(-1, "w " * 30_000, "é"), (-2, None, "a"), (-3, "", "a")]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], (None, "no id", "a")])
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = index_by_id(queries.source_mix(spark, str(tmp_path)))
    assert rows_by_id.keys() == {row[0] for row in rows}

    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, source in rows:
        row = rows_by_id[doc_id]
        assert row["size"] == len((text or "").split())
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 2
        sizes[source] += row["size"]
        sampled_words[source] += row["taken"]
    remaining_budget = 1.5 * sizes.total() - 2 * (sizes.total() - sizes["é"])
    for row in rows_by_id.values():
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == (
            remaining_budget if source == "é" else 2 * sizes[source]
        )
        assert sampled_words[source] == pytest.approx(row["target"], abs=5)
    assert {row["copies"] for row in rows_by_id.values() if row["source"] == "é"} == {
        1,
        2,
    }

    mixed_df = queries.build_training_mix(docs.repartition(7)).apply(docs)
    assert mixed_df.columns == docs.columns
    copies = Counter(mixed_df.select("doc_id").toArrow()["doc_id"].to_pylist())
    assert copies == +Counter(
        {doc_id: row["copies"] for doc_id, row in rows_by_id.items()}
    )


def test_overlapping_source_sample_has_no_duplicates_and_depends_on_seed(spark):
    rows = [
        (n, "w " * 10, ["a", "b,a,a", "b", "b", "b", "b"][n % 6]) for n in range(120)
    ]

    def build_mix(seed):
        weights = {"a": 1, "b": 1}
        memberships = F.split("source", ",")
        return mix_sources(
            create_documents_df(spark, rows),
            weights,
            2 / 3,
            memberships=memberships,
            seed=seed,
        )

    first_mix = build_mix(0)
    rows_by_id = index_by_id(first_mix.documents)
    assert all(rows_by_id[n]["draws"] == [1, 0] for n in range(1, 120, 6))
    assert Counter(row["copies"] for row in rows_by_id.values()) == {1: 80, 0: 40}
    assert list(map(tuple, first_mix.sources.collect())) == [
        ("a", 400, pytest.approx(400), 400),
        ("b", 1000, pytest.approx(400), 400),
    ]
    assert index_by_id(build_mix(1).documents) != rows_by_id


def test_empty_input_returns_empty_mix_and_too_many_patterns_are_rejected(spark):
    empty_df = create_documents_df(spark, [])
    assert queries.build_training_mix(empty_df).apply(empty_df).isEmpty()
    with pytest.raises(ValueError, match="distinct sets of sources"):
        mix_sources(
            create_documents_df(spark, [(1, "w", "a"), (2, "w", "b")]),
            {},
            max_patterns=1,
        )
