import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridshade.llm import queries, sql
from gridshade.llm.line_dedup import drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    documents,
    generate_text,
    run_sql,
    create_documents_with_ignored_rows,
)


def normalize_line(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def brute_force(texts, min_documents, min_chars, keep_first):
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    first_doc_ids = {
        key: min(ids) if keep_first else None for key, ids in doc_ids_by_line.items()
    }

    def should_drop(doc_id, key):
        return (
            len(key) >= min_chars
            and len(doc_ids_by_line[key]) >= min_documents
            and doc_id != first_doc_ids[key]
        )

    for doc_id, lines in lines_by_doc.items():
        dropped_indices = [
            index
            for index, line in enumerate(lines)
            if should_drop(doc_id, normalize_line(line))
        ]
        deduplicated_text = "\n".join(
            line for line in lines if not should_drop(doc_id, normalize_line(line))
        )
        yield doc_id, (
            deduplicated_text,
            len(lines),
            len(dropped_indices),
            dropped_indices,
        )


@pytest.mark.parametrize("settings", [(2, 10, True), (3, 0, False), (40, 4, True)])
def test_line_deduplication_matches_brute_force(spark, settings):
    rng = random.Random(11)
    line_pool = [generate_text(rng, rng.randrange(6)) for _ in range(150)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    transforms = [
        str,
        str.upper,
        str.title,
        " {}\r".format,
        "\t{}\x0b\x0c".format,
        "\xa0{}".format,
    ]

    def generate_document():
        lines = [
            rng.choice(transforms)(rng.choice(line_pool))
            for _ in range(rng.randrange(9))
        ]
        return "\n".join(
            [*lines, "Subscribe to our newsletter"] if rng.random() < 0.4 else lines
        )

    long_line = generate_text(rng, 200_000)
    many_lines = "\n".join(f"line no. {n}" for n in range(60_000))
    corpus = [generate_document() for _ in range(200)] + [
        long_line,
        many_lines,
        *EDGE_CASE_TEXTS,
    ] * 2
    texts = dict(zip(rng.sample(range(-100, 1000), len(corpus)), corpus, strict=True))
    rows_by_id = index_by_id(
        drop_repeated_lines(create_documents_with_ignored_rows(spark, texts), *settings)
    )
    results = {doc_id: tuple(row.values())[1:] for doc_id, row in rows_by_id.items()}
    assert results == dict(brute_force(texts, *settings))


def test_normalizes_only_ascii_letters_and_ascii_whitespace(spark):
    lines = ["École du soir", " ÉCOLE DU SOIR\r", "école du soir", "\xa0École du soir"]
    rows_by_id = index_by_id(drop_repeated_lines(documents(spark, enumerate(lines))))
    assert [rows_by_id[doc_id]["n_dropped"] for doc_id in range(4)] == [0, 1, 0, 0]


def test_length_is_counted_in_code_points(spark):
    text = "😀" * 9 + "\n" + "😀" * 10
    rows_by_id = index_by_id(
        drop_repeated_lines(documents(spark, [(1, text), (2, text)]))
    )
    assert rows_by_id[2]["text"] == "😀" * 9


def test_duplicates_within_one_document_count_once(spark):
    repeated_text = "sing it once again\n" * 3
    docs = documents(spark, [(1, repeated_text), (2, repeated_text + "the end")])
    assert [
        row["n_dropped"] for row in index_by_id(drop_repeated_lines(docs, 3)).values()
    ] == [0, 0]
    rows_by_id = index_by_id(drop_repeated_lines(docs))
    assert (rows_by_id[1]["text"], rows_by_id[2]["text"]) == (repeated_text, "the end")


def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql(sql.statement("repeated_lines"), docs)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.repeated_lines(spark, sample_dir), expected)


def test_empty_input_returns_empty_output(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        drop_repeated_lines(documents(spark, []), min_documents=1)
