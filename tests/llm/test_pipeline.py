import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from gridshade.scratch import materialize
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, apply_random_edits, generate_text

CLEAN_DOC_IDS = set(range(60))
SHOUTED = 100
COPY = 101
LEAK = 102
LONG = 103
EMPTY = 104


def write_corpus(folder, keep_rows=True):
    rng = random.Random(19)
    benchmark_text = generate_text(rng, 30)
    texts = {n: generate_text(rng, 120) for n in CLEAN_DOC_IDS}
    texts |= {n: generate_text(rng, 120).upper() for n in (SHOUTED, *range(200, 208))}
    texts |= {
        COPY: apply_random_edits(rng, texts[3], 1),
        LEAK: f"{generate_text(rng, 90)} {benchmark_text}",
        EMPTY: None,
    }
    texts[LONG] = generate_text(rng, 20_000)
    rows = [*texts.items(), (5, texts[5]), (None, generate_text(rng, 50))]
    tables = {
        "documents": {
            "text": [text for _, text in rows],
            "doc_id": [doc_id for doc_id, _ in rows],
            "source": ["a" if doc_id in CLEAN_DOC_IDS else None for doc_id, _ in rows],
            **{name: ["extra"] * len(rows) for name in CONFLICTING_COLUMN_NAMES},
        },
        "labels": {
            "doc_id": [*range(30), *range(200, 208)],
            "quality": [1] * 30 + [0] * 8,
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        arrow_table = pa.table(columns)
        pq.write_table(
            arrow_table if keep_rows else arrow_table[:0], folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, ids_by_stage = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert ids_by_stage["quality_rules"] == Counter(
        [*CLEAN_DOC_IDS, 5, None, COPY, LEAK, LONG]
    )
    assert ids_by_stage["near_dedup"] == Counter([*CLEAN_DOC_IDS, LEAK, LONG])
    assert ids_by_stage["decontamination"] == Counter([*CLEAN_DOC_IDS, LONG])
    assert (
        ids_by_stage["source_mix"]
        == ids_by_stage["token_output"]
        == Counter([*CLEAN_DOC_IDS, *CLEAN_DOC_IDS, LONG])
    )
    stored_rows = docs.orderBy("start").collect()
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]


def test_end_to_end_run_stores_source_mix_of_clean_documents(spark, tmp_path):
    stored_rows = corpus_pipeline.run(spark, write_corpus(tmp_path)).collect()
    assert Counter(row.doc_id for row in stored_rows) == Counter(
        [*CLEAN_DOC_IDS, *CLEAN_DOC_IDS, LONG]
    )


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    data_dir = write_corpus(tmp_path, keep_rows=False)
    result = corpus_pipeline.run(spark, data_dir, token_folder=f"{data_dir}/store")
    assert (tmp_path / "store" / "manifest").is_dir()
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
