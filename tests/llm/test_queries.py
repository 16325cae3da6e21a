"""Test the built-in queries on realistic tables against values computed in plain Python."""

import base64
import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gridshade.llm import queries
from tests.llm.texts import ascii_lower, index_by_id, split_words


def column(data_dir, table_name, key_col, value_col):
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[key_col, value_col]
    ).to_pylist()
    return {
        row[key_col]: row[value_col] or ""
        for row in sorted(rows, key=lambda row: row[key_col])
    }


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "doc_id", "text")


def test_language_model_holds_out_one_seventh_of_documents(spark, sample_dir, texts):
    tokens_by_id = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in texts.keys() - holdout_ids for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    results = index_by_id(queries.language_model_scores(spark, sample_dir))
    for doc_id, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected = (
            doc_id in holdout_ids,
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
        assert tuple(results[doc_id].values())[1:6] == expected
    assert (
        sum(
            results[doc_id]["score"] - results[doc_id]["base_score"]
            for doc_id in holdout_ids
        )
        > 0
    )


def test_tokens_are_stored_in_document_order(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    results = index_by_id(queries.stored_tokens(spark, sample_dir))
    offset = 0
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert tuple(results[doc_id].values())[1:] == (
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        )
        offset += len(token_ids)


def test_high_quality_documents_passing_base_rules_are_kept(spark, sample_dir, texts):
    results = index_by_id(queries.quality_verdicts(spark, sample_dir))
    assert all(
        results[doc_id]["n_words"] == len(split_words(text))
        for doc_id, text in texts.items()
    )
    assert not any(row["kept"] and row["base_failed"] for row in results.values())
    labels = column(sample_dir, "labels", "doc_id", "quality")
    kept_flags = [
        results[n]["kept"]
        for n in labels
        if labels[n] and not results[n]["base_failed"]
    ]
    assert np.mean(kept_flags) > 0.98


def test_license_scan_reports_exactly_the_declared_licenses(spark, sample_dir, texts):
    license_markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    results = index_by_id(queries.license_scan(spark, sample_dir))
    for doc_id, text in texts.items():
        expected = [
            family
            for family, marker in license_markers.items()
            if marker.lower() in text.lower()
        ]
        assert results[doc_id]["licenses"] == expected


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, sample_dir, texts
):
    items = column(sample_dir, "benchmark", "item_id", "text").values()
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    results = index_by_id(queries.benchmark_contamination(spark, sample_dir))
    flagged_ids = {doc_id for doc_id in texts if results[doc_id]["contaminated"]}
    assert contaminated_ids <= flagged_ids and 0 < len(flagged_ids) <= 1.2 * len(
        contaminated_ids
    )


def test_archived_pages_are_deduplicated_by_payload_digest(spark, sample_dir):
    results = index_by_id(queries.archived_pages(spark, sample_dir), "page_id")
    first_id_by_html = {}
    for page_id, html in column(sample_dir, "pages", "page_id", "html").items():
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        original_id = first_id_by_html.setdefault(html, page_id)
        assert results[page_id]["payload_digest"] == digest
        assert results[page_id]["refers_to"] == (
            None if original_id == page_id else original_id
        )
