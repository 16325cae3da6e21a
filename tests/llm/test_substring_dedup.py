import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshade.llm import queries, sql
from gridshade.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    run_sql,
    create_documents_with_ignored_rows,
    split_words,
)

WORDS = st.lists(st.sampled_from(["a", "b", "ab", "é"]), min_size=1, max_size=25)


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def get_covered_positions(words, seen_windows, width):
    return {
        n + k
        for n, window in enumerate(sliding_windows(words, width))
        if window in seen_windows
        for k in range(width)
    }


@given(WORDS, WORDS, st.integers(1, 4))
def test_factors_cover_exactly_the_windows_found_in_reference(block, reference, width):
    factors = find_long_factors(
        " ".join(block).encode(), " ".join(reference).encode(), width
    )
    positions = {position for start, end in factors for position in range(start, end)}
    assert positions == get_covered_positions(
        block, set(sliding_windows(reference, width)), width
    )


def test_finds_match_spanning_factor_boundary():
    assert list(find_long_factors(b"a b c d e f", b"a b c d \n c d e", 3)) == [
        (0, 4),
        (2, 5),
    ]


@pytest.mark.parametrize(("window", "block_windows"), [(13, 128), (3, 2)])
def test_passage_removal_matches_brute_force(spark, window, block_windows):
    rng = random.Random(17)
    source_words = generate_text(rng, 900).split()
    boilerplate = generate_text(rng, 20)

    def sample_passage():
        start = rng.randrange(880)
        return " ".join(
            source_words[start : start + rng.choice([5, 12, 13, 14, 60, 300])]
        )

    corpus = [
        f"{sample_passage()} {generate_text(rng, n % 4)}\n{sample_passage()}\t{boilerplate}"
        for n in range(120)
    ]
    repeated_text = generate_text(rng, 30)
    long_text = generate_text(rng, 400_000 if window > 3 else 500)
    corpus += [
        f"{repeated_text} {repeated_text}",
        "x " * 400,
        "x " * 300,
        long_text,
        long_text[9000:],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(zip(rng.sample(range(-100, 1000), len(corpus)), corpus, strict=True))
    results = index_by_id(
        remove_repeated_passages(
            create_documents_with_ignored_rows(spark, texts), window, block_windows
        )
    )

    assert results.keys() == texts.keys()
    seen_windows = set()
    for doc_id in sorted(texts):
        words, row = split_words(texts[doc_id]), results[doc_id]
        removed_positions = get_covered_positions(words, seen_windows, window)
        seen_windows.update(sliding_windows(words, window))
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert {
            n for span in row["spans"] for n in range(span["start"], span["end"])
        } == removed_positions
        assert split_words(row["text"]) == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]


def test_remaining_text_preserves_line_breaks(spark):
    docs = documents(spark, [(1, " a b c\n"), (2, "x\n\ny a\tb c z\nw")])
    results = index_by_id(remove_repeated_passages(docs, window=3))
    assert [results[1]["text"], results[2]["text"]] == [" a b c\n", "x\n\ny z\nw"]


def test_query_matches_reference_sql(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql(sql.statement("repeated_passages"), docs)
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
