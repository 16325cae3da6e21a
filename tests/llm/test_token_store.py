import os
import random
import struct
import zlib
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridshade.llm import queries, token_encoder
from gridshade.llm.token_store import TokenLayout, write_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_text,
)

TRICKY_PIECES = [
    *"aJZéÉßÿ×İΣ光😀1.,'\"!#<| \n\t\x1c\x85\xa0\u2003\u030c\u0301",
    *("'s", "'LL", "word", "<|endoftext|>", "<|ENDOFTEXT|>"),
]
TRICKY_TEXTS = (
    st.lists(st.sampled_from(TRICKY_PIECES)).map("".join) | st.text() | st.none()
)


def vocabulary(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name):
    return Tokenizer.from_file(vocabulary(name))


@cache
def encoder(name):
    return token_encoder.encoder_for(Path(vocabulary(name)).read_text())


def get_reference_token_ids(text, name=queries.TOKENIZER_FILE):
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1))
def test_encoders_match_reference_tokenizer(name, texts):
    token_ids, lengths = encoder(name).encode(pa.array(texts, pa.string()))
    expected = [get_reference_token_ids(text, name) for text in texts]
    assert token_ids.tolist() == list(chain(*expected))
    assert lengths.tolist() == list(map(len, expected))


def test_wordwise_encoder_is_used_only_when_tokenizer_drops_whitespace(monkeypatch):
    assert not isinstance(encoder("byte_bpe_50k.json"), token_encoder.WordwiseEncoder)
    wordwise_encoder = encoder(queries.TOKENIZER_FILE)
    assert isinstance(wordwise_encoder, token_encoder.WordwiseEncoder)
    monkeypatch.setattr(token_encoder, "_MOST_REMEMBERED", 5)
    for text in (generate_text(random.Random(seed), 50) for seed in range(3)):
        assert wordwise_encoder.encode(pa.array([text]))[
            0
        ].tolist() == get_reference_token_ids(text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [
        *(generate_text(rng, rng.randrange(200)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
    ]
    doc_rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    return [(None, "no id"), doc_rows[0], *doc_rows]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(request, spark, rows, tmp_path_factory):
    layout = TokenLayout(
        request.param, 2000, file_row_groups=3, page_bytes=1024, page_documents=4
    )
    docs = add_conflicting_columns(documents(spark, reversed(rows))).repartition(5)
    return write_tokens(
        docs, str(tmp_path_factory.mktemp(request.param)), vocabulary(), 2, layout
    )


def test_rows_round_trip_in_order_with_offsets_and_checksums(store, rows):
    token_ids = [[*get_reference_token_ids(text), 2] for _, text in rows]
    offsets = [0, *accumulate(map(len, token_ids))]
    stored_rows = store.documents().orderBy("start").collect()
    assert list(map(tuple, stored_rows)) == [
        (doc_id, offsets[n], len(token_ids[n]), token_ids[n])
        for n, (doc_id, _) in enumerate(rows)
    ]
    checksums = [
        row.ids_crc32
        for row in queries.compute_token_checksums(store).orderBy("start").collect()
    ]
    assert checksums == [
        zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids
    ]


def test_files_have_configured_encoding_row_groups_and_page_indexes(store):
    encoding = (
        "DELTA_BINARY_PACKED"
        if "delta" in Path(store.folder).name
        else "RLE_DICTIONARY"
    )
    files = [
        pq.ParquetFile(path) for path in sorted(Path(store.folder, "tokens").iterdir())
    ]
    assert len(files) > 5
    doc_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert doc_ids[1:] == sorted(doc_ids[1:])
    for file in files:
        assert file.num_row_groups <= 3
        for group_index in range(file.num_row_groups):
            token_column = file.metadata.row_group(group_index).column(4)
            assert encoding in token_column.encodings
            assert token_column.has_offset_index and token_column.has_column_index
            assert (
                sum(file.read_row_group(group_index)["n_tokens"].to_pylist()[:-1])
                < 2000
            )


def test_selective_reads_push_down_filters_and_prune_columns_and_files(
    store, rows, capsys
):
    store.documents().filter("doc_id = 10").select("start", "n_tokens").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,10)" in plan and "token_ids" not in plan

    all_tokens = [
        token for _, text in rows for token in [*get_reference_token_ids(text), 2]
    ]
    range_df = store.token_range(5003, 9000)
    assert len([path for path in range_df.inputFiles() if "/tokens/" in path]) <= 3
    range_tokens = [
        token for row in range_df.orderBy("start").collect() for token in row.token_ids
    ]
    assert range_tokens == all_tokens[5003:9000]
    assert store.token_range(len(all_tokens), len(all_tokens) + 9).isEmpty()


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = write_tokens(documents(spark, []), str(tmp_path), vocabulary(), 2)
    assert queries.compute_token_checksums(store).isEmpty()
