"""Tests for hard negative mining. All vectors are synthetic."""

import math
import operator
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridshade.llm import strassen
from gridshade.llm.hard_negatives import MiningConfig, mine_hard_negatives
from gridshade.llm.window_heaps import EXCLUDED, MAX_SCORE, WindowHeaps
from tests.llm.texts import add_conflicting_columns, table

SIDES = st.integers(0, 13)
ANCHOR_FILTER = "vec_id % 3 = 0"


def create_embeddings_df(spark, rows, label_type=pa.int32()):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=label_type,
    )


def collect_mined_triples(df, anchor_filter=ANCHOR_FILTER, **settings):
    triples = mine_hard_negatives(df, F.expr(anchor_filter), MiningConfig(**settings))
    return sorted(map(tuple, triples.collect()))


def brute_force(rows, config):
    rows = [
        (n, [math.floor(config.scale * x) for x in vector], label)
        for n, vector, label in rows
    ]
    for anchor, anchor_vector, anchor_label in (row for row in rows if row[0] % 3 == 0):
        scored = [
            (sum(map(operator.mul, anchor_vector, vector)), n, label)
            for n, vector, label in rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            (score, n)
            for score, n, label in scored
            if label == anchor_label and n != anchor
        ]
        negatives = [(score, n) for score, n, label in scored if label != anchor_label]
        for positive_score, positive in positives[: config.positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            candidates = [
                (score, n) for score, n in negatives if low <= 100 * score <= high
            ]
            for rank, (score, negative) in enumerate(candidates[: config.negatives], 1):
                yield anchor, positive, rank, negative, positive_score, score


@given(SIDES, SIDES, SIDES, st.integers(1, 4), st.sampled_from([5, 2**62]))
def test_strassen_matches_matmul_including_on_overflow(
    num_rows, inner_dim, num_cols, leaf_size, bound
):
    rng = np.random.default_rng(num_rows)
    left = rng.integers(-bound, bound, (num_rows, inner_dim))
    right = rng.integers(-bound, bound, (inner_dim, num_cols))
    assert np.array_equal(strassen.multiply(left, right, leaf_size), left @ right)


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    calls, einsum = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda *args: calls.append(args) or einsum(*args))
    strassen.multiply(np.ones((128, 127), np.int64), np.ones((127, 1000), np.int64))
    assert len(calls) == 7 * 7


@given(
    st.lists(
        st.integers(-4, 4) | st.sampled_from([EXCLUDED, MAX_SCORE]),
        min_size=2,
        max_size=30,
    ),
    st.integers(1, 4),
    st.data(),
)
def test_merged_heaps_keep_top_k_per_window(scores, k, data):
    lows, highs = np.array(
        [[EXCLUDED + 1, MAX_SCORE], [-2, 2], [0, 0], [-4, -3], [3, 1]]
    ).T
    split_index = data.draw(st.integers(1, len(scores) - 1))
    merged = WindowHeaps(lows, highs, k)
    other = WindowHeaps(lows, highs, k)
    for heaps, ids in (
        (merged, np.arange(split_index, len(scores))),
        (other, np.arange(split_index)),
    ):
        heaps.offer(np.arange(5), np.tile(np.array(scores)[ids], (5, 1)), ids)
    for entry in other.entries():
        merged.push(*entry)
    for window in range(5):
        candidates = [
            (-s, n) for n, s in enumerate(scores) if lows[window] <= s <= highs[window]
        ]
        actual = [
            (-s, n) for entry_window, s, n in merged.entries() if entry_window == window
        ]
        assert sorted(actual) == sorted(candidates)[:k]


@pytest.mark.parametrize(
    ("count", "dimensions", "settings"),
    [
        (1100, 35, {}),
        (300, 70, {"block_rows": 40}),
        (
            200,
            3,
            {
                "scale": 2,
                "positives": 40,
                "negatives": 6,
                "min_percent": 0,
                "block_rows": 30,
            },
        ),
    ],
)
def test_mining_matches_brute_force(spark, count, dimensions, settings):
    rng = random.Random(count)
    shared_vector = [rng.gauss(0, 1) for _ in range(dimensions)]

    def generate_vector():
        length = rng.choice([dimensions] * 8 + [dimensions - 1, 0])
        return (
            shared_vector
            if rng.random() < 0.33
            else [rng.gauss(0.2, 1) for _ in range(length)]
        )

    ids = rng.sample(range(-count, count), count - 2) + [EXCLUDED, MAX_SCORE]
    rows = [(vec_id, generate_vector(), rng.choice([0, 0, 1, 2, 3])) for vec_id in ids]
    rows.append((3 * count, shared_vector, 99))
    invalid_rows = [
        (None, shared_vector, 0),
        (ids[0], None, 0),
        (ids[1], shared_vector, None),
    ]
    invalid_rows += [
        (6 * count, [1.0, x], 0) for x in (None, math.nan, math.inf, -math.inf)
    ]
    input_df = add_conflicting_columns(
        create_embeddings_df(spark, rows + invalid_rows + rows[:5])
    ).withColumns(
        dict.fromkeys(
            ["vector", "is_anchor", "windows", "rank", "anchor_id"], F.lit("extra")
        )
    )
    expected = sorted(brute_force(rows, MiningConfig(**settings)))
    assert len(expected) > count
    assert collect_mined_triples(input_df.repartition(3), **settings) == expected


def test_window_bounds_are_inclusive_and_string_labels_are_supported(spark):
    values = {0: 1, 1: 100, 2: 96, 3: 95, 4: 50, 5: 49}
    rows = [(n, [x / 256], "cat" if n < 2 else "dog") for n, x in values.items()]
    actual = collect_mined_triples(
        create_embeddings_df(spark, rows, pa.string()), "vec_id = 0"
    )
    assert actual == [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30 + 1.0], 0), (1, [2**30 + 3.0], 0)]
    rows += [(2, [2**29 + 2.0], 1), (4, [2**29 + 1.0], 1)]
    assert collect_mined_triples(create_embeddings_df(spark, rows), scale=1) == list(
        brute_force(rows, MiningConfig(scale=1))
    )


def test_raises_when_scores_may_overflow(spark):
    with pytest.raises(PySparkException, match="may not fit 64 bits"):
        collect_mined_triples(
            create_embeddings_df(spark, [(0, [1e30], 0), (1, [1e30], 0)])
        )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 0)], [(0, [], 0)]])
def test_returns_empty_without_rows_anchors_or_positives(spark, rows):
    assert collect_mined_triples(create_embeddings_df(spark, rows)) == []
