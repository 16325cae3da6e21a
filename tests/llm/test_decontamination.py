import random
from difflib import SequenceMatcher
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshade.llm import tasks, term_pairs
from gridshade.llm.decontamination import (
    RetrievalConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from gridshade.llm.latent_index import LatentIndex
from gridshade.llm.leak_checks import BenchmarkItem, LeakRules
from gridshade.llm.passages import CorpusFrequencies, Terms, TfidfVectorizer
from gridshade.llm.randomized_svd import right_singular_vectors
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    generate_text,
    table,
)

SHORT_STRINGS = st.text("abc", min_size=1, max_size=12)


def create_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def pairs(leaks):
    return {(row.doc_id, row.item_id) for row in leaks.collect()}


def in_phrases(text, other):
    trigram_starts = [
        start for start in range(len(text) - 2) if text[start : start + 3] in other
    ]
    return len({start + offset for start in trigram_starts for offset in range(3)})


@given(SHORT_STRINGS, SHORT_STRINGS, SHORT_STRINGS)
def test_overlap_matches_reference_implementation(question, answer, text):
    item = question + answer
    lcs_row = [0] * (len(text) + 1)
    for item_char in item:
        prev_row, lcs_row = lcs_row, [0]
        for i, text_char in enumerate(text):
            lcs_row.append(
                prev_row[i] + 1
                if item_char == text_char
                else max(prev_row[i + 1], lcs_row[i])
            )
    longest_match = SequenceMatcher(None, item, text).find_longest_match().size
    trigram_coverage = min(in_phrases(item, text), in_phrases(text, item))
    assert BenchmarkItem(item, len(answer)).overlap(text) == (
        lcs_row[-1],
        longest_match,
        trigram_coverage,
        answer in text,
    )


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 150)) + rng.normal(
        0, 0.01, (400, 150)
    )
    columns = pa.array([range(150)] * 400, pa.list_(pa.int32()))
    df = spark.createDataFrame(pa.table({"columns": columns, "values": list(matrix)}))
    values, vectors = right_singular_vectors(df.repartition(3), 150, rank=5)
    exact = np.linalg.svd(matrix)
    assert values == pytest.approx(exact.S[:5], rel=1e-6)
    assert np.abs(exact.Vh[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-4)


@pytest.mark.parametrize(
    "retrieval",
    [RetrievalConfig(), RetrievalConfig(rank=64, block_words=6000, blocks_per_scan=2)],
)
def test_retrieval_has_high_recall_against_brute_force(spark, retrieval):
    rng = random.Random(13)
    items = [generate_text(rng, rng.randrange(15, 70)) for _ in range(400)]
    perturbations = [
        lambda item: item,
        lambda item: item.upper().replace(" ", ", "),
        lambda item: apply_random_edits(rng, item, len(item.split()) // 5),
        lambda item: " ".join(
            f"{w} um" if n % 4 == 0 else w for n, w in enumerate(item.split())
        ),
        lambda item: " ".join(item.split()[-15:]),
        lambda item: " ".join(item.split()[:6]),
        lambda item: "",
    ]
    injected = {n: perturbations[n % 7](items[n]) for n in range(350)}
    texts = {
        n: f"{generate_text(rng, n % 90)} {text} {generate_text(rng, 60)}"
        for n, text in injected.items()
    }

    def is_contaminated(doc_id):
        item = BenchmarkItem(items[doc_id].split(), len(items[doc_id].split()))
        tokens = injected[doc_id].lower().replace(",", "").split()
        return LeakRules().is_leak(item, item.overlap(tokens))

    expected = {(doc_id, doc_id) for doc_id in texts if is_contaminated(doc_id)}
    docs = documents(spark, texts.items())
    actual = pairs(
        find_leaks(
            docs, create_benchmark_df(spark, enumerate(items)), retrieval=retrieval
        )
    )
    assert len(expected) == 250 and actual <= expected
    assert len(actual) >= 0.96 * len(expected)
    assert {(n, n) for n in texts if n % 7 < 2} <= actual


def test_single_scan_has_high_recall_against_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(29)
    items = [
        generate_text(rng, rng.choice([1, 3, 4, 5, 7, 9, 12, 20, 40, 60]))
        for _ in range(150)
    ]
    injected = [
        apply_random_edits(rng, item, len(item.split()) // rng.choice([4, 9, 99]))
        for item in items
    ]
    texts = [
        f"{generate_text(rng, 90)} {text} {generate_text(rng, 50)}" for text in injected
    ] + items[:30]
    tokenized_docs = [text.split() for text in texts]
    benchmark_items = [BenchmarkItem(item.split(), len(item.split())) for item in items]
    expected = {
        (doc_id, item_id)
        for doc_id, tokens in enumerate(tokenized_docs)
        for item_id, item in enumerate(benchmark_items)
        if LeakRules().leaks_in(item, tokens)
    }
    verbatim = {
        (n, n)
        for n in range(150)
        if injected[n] == items[n] and benchmark_items[n].length >= 4
    }

    monkeypatch.setattr(tasks, "write_down", Mock(wraps=tasks.write_down))
    docs = documents(spark, enumerate(texts))
    benchmark = create_benchmark_df(spark, enumerate(items))
    actual = pairs(
        find_leaks(docs, benchmark, retrieval=RetrievalConfig(block_words=1000))
    )
    assert verbatim <= actual <= expected and len(actual) >= 0.97 * len(expected)
    assert [call.args[1] for call in tasks.write_down.mock_calls].count("leaks") == 1


def test_detects_short_and_unsegmented_items_standalone_and_embedded(spark):
    # The benchmark items are synthetic.
    items = [
        "What is the capital of Australia? Canberra",
        "下列哪一座城市最早在冬季修建了横跨维尔姆河的石桥，并因此成为北方省份的贸易中心？旧卡尔斯克",
        "维尔姆河有多长？九里",
        "เมืองใดเป็นเมืองแรกที่สร้างสะพานหินข้ามแม่น้ำเวล์มในฤดูหนาวของจังหวัดทางเหนือ",
    ]
    rng = random.Random(31)

    def generate_filler():
        return (
            "".join(rng.choices("".join(items[1:]), k=600))
            + f" {generate_text(rng, 300)} 的"
        )

    texts = [
        *items,
        *(generate_filler() + item + "的" + generate_filler() for item in items),
    ]
    texts += [
        "What is the capital of Austria? Vienna, not Canberra",
        "维尔姆河有九里长。",
    ]
    texts += [generate_filler() for _ in range(20)]
    leaks = find_leaks(
        documents(spark, enumerate(texts)), create_benchmark_df(spark, enumerate(items))
    )
    assert pairs(leaks) == {(doc_id, doc_id % 4) for doc_id in range(8)}


def test_tokenizes_ideographs_individually_regardless_of_separators():
    terms = Terms.of(pa.array(["光伏，Panel电站。", "光 伏 panel 电 站"]))
    assert terms.counts.tolist() == [5, 5]
    assert terms.of_text(0).tolist() == terms.of_text(1).tolist()


def test_detects_reordered_clauses_but_not_shuffled_words(spark):
    rng = random.Random(23)
    items = [generate_text(rng, 24).split() for _ in range(20)]
    reordered = [[*item[16:], *item[8:16], *item[:8]] for item in items]
    shuffled = [rng.sample(item, len(item)) for item in items]
    texts = [
        f"{generate_text(rng, 70)} {' '.join(tokens)} {generate_text(rng, 70)}"
        for tokens in reordered + shuffled
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert pairs(leaks) == {(doc_id, doc_id) for doc_id in range(len(items))}


def test_single_occurrence_of_repeated_phrase_is_not_a_leak():
    item = BenchmarkItem("row your boat".split() * 10, 30)
    assert not LeakRules().leaks_in(item, "we sang row your boat all day".split())


def test_detects_paraphrased_question_only_when_answer_is_present(spark):
    # The benchmark item is synthetic.
    question = (
        "which small inland town of the northern province first built a stone bridge across the "
        "wide Velm river during winter"
    )
    paraphrase = (
        "the small inland place in that northern province which first put a stone bridge over "
        "Velm river was"
    )
    benchmark = [(1, question, "Old Karsk")]
    benchmark = table(
        spark, benchmark, item_id=pa.int64(), text=pa.string(), answer=pa.string()
    )
    docs = documents(
        spark, [(1, f"{paraphrase} “Old Karsk”."), (2, f"{paraphrase} never named.")]
    )
    leaks = find_leaks(docs, benchmark, LeakRules(paraphrase_share=0.75))
    assert [(row.doc_id, row.answer_found) for row in leaks.collect()] == [(1, True)]


def test_handles_edge_case_rows_and_leak_at_end_of_long_document(spark):
    rng = random.Random(14)
    item = generate_text(rng, 30)
    clean_text = f"{generate_text(rng, 100)} one"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{generate_text(rng, 400_000)} {item}"),
        (None, item),
    ]
    rows += [(21, item), (21, clean_text), (22, clean_text), (22, clean_text)]
    docs = add_conflicting_columns(documents(spark, rows))
    items = [(1, item), (1, item), (2, item), (3, None), (4, "one"), (None, clean_text)]
    items = create_benchmark_df(spark, items)
    leaks = find_leaks(docs, items)
    flags = index_by_id(flag_contaminated(docs, leaks))
    assert len(flags) == len(EDGE_CASE_TEXTS) + 3
    assert {n: row["item_ids"] for n, row in flags.items() if row["contaminated"]} == {
        3: [4],
        20: [1, 2],
        21: [1, 2],
    }
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 2, 4, 5, 22, 22]

    assert find_leaks(docs.limit(0), items).isEmpty()
    assert find_leaks(docs, items.limit(0)).isEmpty()
    assert find_leaks(docs.limit(3), create_benchmark_df(spark, [(1, "?!")])).isEmpty()


def test_fits_latent_index_on_all_documents(spark, monkeypatch):
    rng = random.Random(31)
    item = generate_text(rng, 30)
    texts = [generate_text(rng, 2000) for _ in range(300)]
    monkeypatch.setattr(LatentIndex, "fit", Mock(wraps=LatentIndex.fit))
    find_leaks(
        documents(spark, enumerate(texts)), create_benchmark_df(spark, [(1, item)])
    )
    training_df = LatentIndex.fit.call_args.args[2]
    assert sorted(row.text for row in training_df.collect()) == sorted([item, *texts])


@pytest.mark.parametrize("room", [500, 1 << 22])
def test_aggregated_term_pairs_match_passage_gram_matrix(spark, monkeypatch, room):
    rng = random.Random(32)
    texts = [generate_text(rng, length) for length in range(150)]
    weights = np.linspace(0.1, 1, len(texts))
    df = spark.createDataFrame(
        pa.table({"text": texts, "weight": weights})
    ).repartition(3)
    terms = Terms.of(pa.array(texts))
    vectorizer = TfidfVectorizer(terms.values[:400], CorpusFrequencies.count(df))
    columns, norms = vectorizer.vectors(terms)
    passages = np.zeros((len(columns), len(vectorizer) + 1))
    np.put_along_axis(
        passages, columns, (weights[terms.passages()[0]] / norms)[:, None], 1
    )
    passages = passages[:, :-1] * vectorizer.idf

    monkeypatch.setattr(term_pairs, "DENSE_PAIRS", room)
    monkeypatch.setattr(term_pairs, "LISTED_PAIRS", room)
    actual = np.zeros((len(vectorizer), len(vectorizer)))
    expected = passages.T @ passages
    for dense_row, sparse_row in zip(
        actual, term_pairs.gram_rows(df, vectorizer).collect(), strict=True
    ):
        dense_row[sparse_row["columns"]] = sparse_row["values"]
    projection = np.random.default_rng(32).random(len(vectorizer))
    np.testing.assert_allclose(
        *(gram[np.argsort(gram @ projection)] for gram in (actual, expected))
    )
