"""Split texts into overlapping passages of terms and encode the passages as TF-IDF vectors."""

import re
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.llm import tasks
from gridshade.llm.tasks import Batches
from gridshade.llm.word_arrays import (
    Words,
    fingerprints,
    find_sorted_indices,
    concat_ranges,
    run_start_mask,
    start_offsets,
)

PASSAGE_TERMS = 32
STRIDE = PASSAGE_TERMS // 2

# Number of hash buckets used to count document frequencies for all terms in the corpus.
_BUCKETS = 1 << 18
# Indices of the two corpus-wide totals stored after the bucket counts.
_ALL_DOCUMENTS = _BUCKETS
_ALL_TERMS = _BUCKETS + 1

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
# Latin-1 marks, the General Punctuation and CJK Symbols blocks, and full-width punctuation.
_WIDE_PUNCTUATION = (
    r"\xA0-\xBF\u2000-\u206F\u3000-\u303F\uFF01-\uFF0F\uFF1A-\uFF20\uFF5B-\uFF65"
)
# The Unicode blocks of Han ideographs.
_IDEOGRAPHS = r"\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
# Other scripts without spaces: Thai, Lao, Tibetan and Burmese; Khmer; Japanese kana.
_UNSPACED_LETTERS = (
    range(0x0E00, 0x10A0),
    range(0x1780, 0x1800),
    range(0x3040, 0x3100),
)
_TERM_START_LETTERS = "".join(
    chr(letter) for block in _UNSPACED_LETTERS for letter in block[::3]
)
_WIDE_BREAK = re.compile(
    f"[{_WIDE_PUNCTUATION}]|(?=[{_IDEOGRAPHS}{_TERM_START_LETTERS}])|(?<=[{_IDEOGRAPHS}])"
)
# In UTF-8, every character in `_WIDE_BREAK` has at least one byte outside this set.
_PLAIN_BYTES = bytes([*range(0xC2), *range(0xC3, 0xE0)])


@dataclass(frozen=True)
class Terms:
    """Term fingerprints for a batch of texts, in order, and the number of terms per text.

    Terms are case-insensitive and delimited by whitespace and punctuation. Scripts without spaces
    are segmented into roughly word-sized terms: each ideograph is a term, and in the other scripts
    a fixed third of the letters start a new term. A quotation is therefore segmented the same way
    regardless of its position.
    """

    values: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Terms":
        """Tokenize a non-empty array of texts. A null text has no terms."""
        raw = texts.fill_null("").cast(pa.binary()).to_pylist()
        normalized = pa.array(list(map(_normalize_separators, raw))).view(pa.string())
        words = Words.of(pc.ascii_lower(normalized))
        casefolded = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
        return Terms(fingerprints(casefolded)[words.codes], words.counts)

    def of_text(self, text: int) -> np.ndarray:
        """Return the terms of the text at the given index."""
        return self.values[self.starts[text] :][: self.counts[text]]

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each text's terms in `values`."""
        return start_offsets(self.counts)

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and offset in that text. Passages cover every term."""
        n_strides = -(-self.counts // STRIDE)
        n_passages = np.where(n_strides > 1, n_strides - 1, n_strides)
        return (
            np.repeat(np.arange(len(n_passages)), n_passages),
            concat_ranges(0, n_passages) * STRIDE,
        )


@dataclass(frozen=True)
class CorpusFrequencies:
    """The inverse document frequency of each hash bucket, and the corpus's total term count."""

    idf: np.ndarray
    terms: int

    @staticmethod
    def count(texts: DataFrame) -> "CorpusFrequencies":
        """Compute the frequencies over all rows of `texts`."""
        bucket_counts = (
            tasks.map_batches(
                texts.select("text"), _count_documents, "bucket long, count long"
            )
            .groupBy("bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(_BUCKETS + 2, np.int64)
        counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
        idf = np.log((counts[_ALL_DOCUMENTS] + 1) / (counts[:_BUCKETS] + 1)) + 1
        return CorpusFrequencies(idf.astype(np.float32), int(counts[_ALL_TERMS]))


class TfidfVectorizer:
    """Encode passages as unit TF-IDF vectors with one column per vocabulary term.

    Term frequency is binary. Out-of-vocabulary terms have no column but contribute to the L2 norm.
    """

    def __init__(self, vocabulary: np.ndarray, frequencies: CorpusFrequencies) -> None:
        self.vocabulary = np.unique(vocabulary)
        vocabulary_idf = frequencies.idf[_bucket_ids(self.vocabulary)]
        self._weights = np.concatenate(
            [vocabulary_idf, frequencies.idf, np.zeros(1, np.float32)]
        )

    def __len__(self) -> int:
        return len(self.vocabulary)

    @property
    def idf(self) -> np.ndarray:
        """The IDF weight of each column."""
        return self._weights[: len(self)]

    def vectors(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's sorted column indices, padded with `len(self)`, and L2 norm."""
        padding_index = len(self._weights) - 1
        buckets = _bucket_ids(terms.values)
        weight_indices = buckets + len(self)
        candidates = np.flatnonzero(self._has_column[buckets])
        columns = find_sorted_indices(self.vocabulary, terms.values[candidates])
        weight_indices[candidates[columns >= 0]] = columns[columns >= 0]

        text, offset = terms.passages()
        positions = offset[:, None] + np.arange(PASSAGE_TERMS)
        rows = weight_indices.take(terms.starts[text, None] + positions, mode="clip")
        rows[positions >= terms.counts[text, None]] = padding_index
        rows.sort(axis=1)
        rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = padding_index
        norms = np.linalg.norm(self._weights[rows], axis=1)
        return np.sort(np.minimum(rows, len(self)), axis=1), norms

    @cached_property
    def _has_column(self) -> np.ndarray:
        return np.bincount(_bucket_ids(self.vocabulary), minlength=_BUCKETS) > 0


def _normalize_separators(text: bytes) -> bytes:
    if text.translate(None, _PLAIN_BYTES):
        text = _WIDE_BREAK.sub(" ", text.decode(errors="replace")).encode()
    return text.translate(_PUNCTUATION_TO_SPACE)


def _bucket_ids(terms: np.ndarray) -> np.ndarray:
    return (terms & np.uint64(_BUCKETS - 1)).astype(np.int32)


def _count_documents(batches: Batches) -> Batches:
    counts = np.zeros(_BUCKETS + 2, np.int64)
    for block in tasks.text_blocks(batches):
        terms = Terms.of(block["text"])
        doc_indices = np.repeat(np.arange(len(block)), terms.counts)
        pairs = np.sort(doc_indices * _BUCKETS + _bucket_ids(terms.values))
        counts += np.bincount(
            pairs[run_start_mask(pairs)] % _BUCKETS, minlength=len(counts)
        )
        counts[[_ALL_DOCUMENTS, _ALL_TERMS]] += len(block), len(terms.values)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )
