import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshade.llm import elias_fano, packets
from gridshade.llm.language_model import LanguageModel
from gridshade.llm.ngram_trie import Trie, Trigrams, write_trie
from gridshade.llm.word_arrays import stable_argsort
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    documents,
    generate_text,
    create_documents_with_ignored_rows,
    split_words,
)

NUMBERS = st.one_of(st.integers(0, 300), st.integers(0, 2**64 - 1))


@given(st.lists(NUMBERS))
def test_stable_argsort_matches_numpy_for_small_and_large_keys(numbers):
    keys = np.array(numbers * 2, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, stable=True).tolist()
    assert keys.tolist() == numbers * 2


@given(st.lists(NUMBERS), st.lists(NUMBERS))
def test_elias_fano_matches_uncompressed_array(values, extra_targets):
    values = np.sort(np.array(values, np.uint64))
    targets = np.concatenate([values, np.array(extra_targets, np.uint64)])
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 10_000))
    assert elias_fano.encode(values).nbytes * 8 / len(values) < 8 + 2.1


@pytest.mark.parametrize(
    "gaps",
    [[0, 1, 2], [0] * 500 + [10**9], [1] * 300 + [10**6], [10**12]],
    ids=["dense", "long runs of equals", "crowded buckets", "even"],
)
@pytest.mark.parametrize("scanned", [0, 8, 10**9], ids=["bisected", "mixed", "scanned"])
def test_elias_fano_lookups_are_correct_across_many_sample_blocks(
    gaps, scanned, monkeypatch
):
    monkeypatch.setattr(elias_fano, "_SCANNED_PER_QUESTION", scanned)
    monkeypatch.setattr(elias_fano, "_QUESTIONS_AT_ONCE", 1000)
    rng = np.random.default_rng(2)
    values = np.cumsum(rng.choice(gaps, 20_000)).astype(np.uint64)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    shuffled_indices = rng.permutation(len(values))
    assert sequence[shuffled_indices].tolist() == values[shuffled_indices].tolist()
    targets = np.concatenate([values, values + 1, values - 1])
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_searches_in_place_with_sample_index_under_one_bit_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(1, 512, 300_000)).astype(
        np.uint64
    )
    encoded = elias_fano.encode(values)
    samples = elias_fano.sample(encoded)
    assert samples.nbytes * 8 < len(values)

    tracemalloc.start()
    try:
        sequence = elias_fano.EliasFano(encoded, samples)
        actual = sequence[sequence.successor(values[::10_000])[0]]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.tolist() == values[::10_000].tolist()
    assert peak_bytes < encoded.nbytes / 20


@pytest.mark.parametrize("size", [1, 2000])
def test_packets_round_trip_records_by_shard(size):
    rng = np.random.default_rng(size)
    shards = rng.integers(0, 3, size)
    keys = rng.integers(-(2**63), 2**63, size)
    packed = packets.pack(shards, keys, np.arange(size, dtype=np.uint32))
    for row_index, shard in enumerate(packed["shard"].to_pylist()):
        unpacked_keys, indices = packets.unpack(
            packed.slice(row_index, 1), (np.int64, np.uint32)
        )
        assert indices.tolist() == np.flatnonzero(shards == shard).tolist()
        assert unpacked_keys.tolist() == keys[indices].tolist()


def test_trie_probabilities_sum_to_one_per_context(tmp_path):
    vocab_size = 60
    observed = np.minimum(
        np.random.default_rng(1).zipf(1.4, (20_000, 3)), vocab_size - 2
    )
    distinct, counts = np.unique(observed, axis=0, return_counts=True)
    dtypes = (np.uint64, np.uint32, np.uint32)
    trigrams = Trigrams(
        *(
            column.astype(dtype)
            for column, dtype in zip(distinct.T, dtypes, strict=True)
        )
    )
    path = str(tmp_path / "trie")
    write_trie(
        path, trigrams, counts, lambda labels, _: np.full(len(labels), 1 / vocab_size)
    )

    for middle, first in [
        (1, 1),
        (2, 7),
        (30, 1),
        (5, vocab_size - 1),
        (vocab_size - 1, 1),
    ]:
        query_columns = (
            np.full(vocab_size, middle),
            np.full(vocab_size, first),
            np.arange(vocab_size),
        )
        result = Trie(path).look_up(
            Trigrams(*map(np.ndarray.astype, query_columns, dtypes))
        )
        probabilities = 10**result.log_probability / np.where(
            result.backed_off, vocab_size, 1
        )
        assert probabilities.sum() == pytest.approx(1, abs=0.02)


def tokens(text):
    return [*split_words(ascii_lower(text)), ""]


def test_counts_and_base_scores_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    texts = dict(
        enumerate(
            [
                *(generate_text(rng, 80) for _ in range(40)),
                *EDGE_CASE_TEXTS,
                generate_text(rng, 400_000),
            ]
        )
    )
    training = {n: text for n, text in texts.items() if n % 3}
    model = LanguageModel.train(
        create_documents_with_ignored_rows(spark, training), str(tmp_path), 50_000, 4
    )
    scored = index_by_id(model.score(create_documents_with_ignored_rows(spark, texts)))

    counts = Counter(token for text in training.values() for token in tokens(text))
    assert model.lexicon().tokens == counts.total()
    assert scored.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_counts, row = [counts[token] for token in tokens(text)], scored[doc_id]
        base_score = math.fsum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-10)
        assert -math.inf < row["score"] < 0


def compute_discounts(contexts) -> list[float]:
    """Return discounts for counts 0, 1, 2 and 3+, using defaults if any count from 1 to 4 is absent."""
    count_freqs = Counter(
        count for next_counts in contexts.values() for count in next_counts.values()
    )
    if not all(count_freqs[count] for count in range(1, 5)):
        return [0, 0.5, 1, 1.5]
    ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    return [
        0,
        *(
            n - (n + 1) * ratio * count_freqs[n + 1] / count_freqs[n]
            for n in range(1, 4)
        ),
    ]


def kneser_ney_score(training: list[str], text: str) -> float:
    unigrams = Counter(
        token for training_text in training for token in tokens(training_text)
    )
    trigrams = defaultdict(Counter)
    bigrams = defaultdict(Counter)
    for doc_tokens in map(tokens, training):
        bigrams[""][doc_tokens[0]] += 1
        for first, second, third in zip(
            ["", *doc_tokens], doc_tokens, doc_tokens[1:], strict=False
        ):
            bigrams[second][third] += not trigrams[first, second][third]
            trigrams[first, second][third] += 1

    discounts_by_order = compute_discounts(bigrams), compute_discounts(trigrams)
    total, doc_tokens = 0.0, tokens(text)
    for first, second, third in zip(
        ["", "", *doc_tokens], ["", *doc_tokens], doc_tokens, strict=False
    ):
        probability = (unigrams[third] + 1) / (unigrams.total() + len(unigrams) + 1)
        contexts = bigrams[second], trigrams[first, second]
        for next_counts, discounts in zip(contexts, discounts_by_order, strict=True):
            if next_counts:
                backoff_mass = (
                    sum(discounts[min(count, 3)] for count in next_counts.values())
                    * probability
                )
                discounted_count = (
                    next_counts[third] - discounts[min(next_counts[third], 3)]
                )
                probability = (discounted_count + backoff_mass) / next_counts.total()
        total += math.log10(probability)
    return total


@pytest.mark.parametrize("common_share", [1e-6, 0.05])
def test_scores_match_kneser_ney_within_quantisation_error(
    spark, tmp_path, monkeypatch, common_share
):
    # At a 5% threshold, words that occur once count as rare and are scored in their own shards.
    monkeypatch.setattr("gridshade.llm.language_model.COMMON_SHARE", common_share)
    training = [
        "the cat sat on a mat",
        "the cat ran to the dog",
        "a dog sat on the cat",
    ]
    training += ["birds fly"]
    eval_texts = [
        "the dog ran on a cat",
        "mat mat the fly",
        "birds unheard of",
        "fly birds",
        "",
    ]
    eval_texts += training
    model = LanguageModel.train(
        documents(spark, enumerate(training)), str(tmp_path), min_shards=3
    )
    for doc_id, row in index_by_id(
        model.score(documents(spark, enumerate(eval_texts)))
    ).items():
        assert row["score"] == pytest.approx(
            kneser_ney_score(training, eval_texts[doc_id]), abs=0.02
        )


def max_score_error(spark, model, training, eval_texts):
    scored = index_by_id(model.score(documents(spark, enumerate(eval_texts))))
    return max(
        abs(scored[n]["score"] - kneser_ney_score(training, text))
        for n, text in enumerate(eval_texts)
    )


@pytest.mark.parametrize("common_share", [1e-6, 0.1])
def test_contexts_split_across_shards_preserve_total_counts(
    spark, tmp_path, monkeypatch, common_share
):
    # At a 10% threshold, "of" and "the" are split across shards; all other words count as rare,
    # even those that occur more than once.
    monkeypatch.setattr("gridshade.llm.language_model.COMMON_SHARE", common_share)
    training = [f"w{n} of the x{n % 5}" for n in range(12)]
    training += [
        "in the x4",
        "on the x2 of x3",
        "x1 of w2",
        "the x1 x2 x3",
        "w1 x3 the w2",
    ]
    eval_texts = [
        f"new {bigram} x{n}"
        for bigram in ("of the", "in the", "w3 of")
        for n in range(7)
    ]
    eval_texts += ["the of the of", *training]
    docs = documents(spark, enumerate(training))
    model = LanguageModel.train(docs, str(tmp_path), shard_tokens=16, min_shards=1)
    assert max_score_error(spark, model, training, eval_texts) < 0.02


@pytest.mark.parametrize("shard_tokens", [16, 1_200_000])
def test_first_token_is_scored_with_start_of_document_context(
    spark, tmp_path, shard_tokens
):
    training = [*(f"dear w{n} bye" for n in range(9)), "hello", ""]
    docs = documents(spark, enumerate(training))
    model = LanguageModel.train(docs, str(tmp_path), shard_tokens, min_shards=2)
    assert (
        max_score_error(spark, model, training, ["dear", "bye", "hello", "unseen", ""])
        < 0.02
    )


@pytest.mark.parametrize("shard_tokens", [400, 1_200_000])
def test_discounts_use_corpus_wide_counts(spark, tmp_path, shard_tokens):
    rng = random.Random(4)
    training = [generate_text(rng, 5) for _ in range(500)]
    eval_texts = [*training[:10], *(generate_text(rng, 5) for _ in range(10))]
    docs = documents(spark, enumerate(training))
    model = LanguageModel.train(docs, str(tmp_path), shard_tokens, min_shards=6)
    assert max_score_error(spark, model, training, eval_texts) < 0.02


def test_hot_bigram_does_not_skew_shards_or_break_word_order_scoring(spark, tmp_path):
    rng = random.Random(3)
    phrases = [generate_text(rng, 4) for _ in range(150)]

    def generate_skewed_text():
        return " ".join(
            f"{rng.choice(phrases)} of the x{rng.randrange(10**6)}" for _ in range(30)
        )

    training_df = documents(spark, [(n, generate_skewed_text()) for n in range(300)])
    model = LanguageModel.train(
        training_df, str(tmp_path), shard_tokens=4000, min_shards=1
    )
    shard_sizes = (
        spark.read.parquet(f"{tmp_path}/manifest").toArrow()["trigrams"].to_numpy()
    )
    assert shard_sizes.max() < 3 * shard_sizes.mean()

    held_out_words = generate_skewed_text().split()
    eval_rows = [
        (0, " ".join(held_out_words)),
        (1, " ".join(rng.sample(held_out_words, len(held_out_words)))),
    ]
    scored = index_by_id(model.score(documents(spark, eval_rows)))
    assert scored[0]["score"] > scored[0]["base_score"] > scored[1]["score"]


def test_empty_model_scores_zero_and_cannot_be_overwritten(spark, tmp_path):
    empty_df = documents(spark, [])
    model = LanguageModel.train(empty_df, str(tmp_path), min_shards=2)
    assert model.score(empty_df).isEmpty()
    assert tuple(model.score(documents(spark, [(7, "a b")])).first()) == (
        7,
        3,
        0,
        0,
        0,
        1,
    )
    with pytest.raises(FileExistsError):
        LanguageModel.train(empty_df, str(tmp_path))
