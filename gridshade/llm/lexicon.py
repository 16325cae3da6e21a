"""Word encoding and shard assignment for the language model.

A word that makes up at least a millionth of the training tokens is *common* and gets a small
integer ID, so there are at most a million of them. Every other word is keyed by its fingerprint,
with its count stored in its own shard. Very common words are *salted* by the next word into
variants that are spread across shards. This avoids skew from contexts such as "the" or "of the",
while keeping all occurrences of an n-gram in the same shard.
"""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from gridshade.llm.files import atomic_file, open_file
from gridshade.llm.ngram_trie import Trigrams
from gridshade.llm.word_arrays import (
    Words,
    hash_columns,
    fingerprints,
    find_sorted_indices,
    start_offsets,
)

COMMON_SHARE = 1e-6
# The end-of-text token is the empty string, which no word can equal.
END_TOKEN = fingerprints(pa.array([""]))

_STAT_FIELDS = ("tokens", "distinct_tokens", "shards", "variant_tokens")


def shard_among(shards: int, keys: np.ndarray) -> np.ndarray:
    """Hash-partition middle keys into `shards` tries, using only their labels (lower 32 bits)."""
    return hash_columns(keys.astype(np.uint32)) % np.uint64(shards)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct fingerprints, each token's index into them, and each text's token count.

    A text's tokens are its ASCII-lowercased words followed by one end token.
    """
    words = Words.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.vocabulary))
    return (
        np.concatenate([fingerprints(words.vocabulary), END_TOKEN]),
        codes,
        words.counts + 1,
    )


@dataclass(frozen=True)
class Lexicon:
    """The common-word vocabulary and corpus statistics loaded by every task.

    Attributes:
        common: sorted fingerprints of the common words and the end token.
        common_counts: training count of each entry in `common`.
        tokens, distinct_tokens: total and distinct training token counts.
        shards: number of tries.
        variant_tokens: number of occurrences of a common word per salted variant.
    """

    common: np.ndarray
    common_counts: np.ndarray
    tokens: int
    distinct_tokens: int
    shards: int
    variant_tokens: int

    def save(self, path: str) -> None:
        """Write the lexicon to a single Parquet file."""
        stats = json.dumps({name: getattr(self, name) for name in _STAT_FIELDS})
        table = pa.table({"word": self.common, "count": self.common_counts})
        with atomic_file(path) as stream:
            pq.write_table(table.replace_schema_metadata({"figures": stats}), stream)

    @staticmethod
    def load(path: str) -> "Lexicon":
        """Read a lexicon written by `save`."""
        with open_file(path) as source:
            table = pq.ParquetFile(source).read(use_threads=False)
        stats = json.loads(table.schema.metadata[b"figures"])
        return Lexicon(table["word"].to_numpy(), table["count"].to_numpy(), **stats)

    def trigrams(self, texts: pa.Array) -> tuple[Trigrams, np.ndarray]:
        """Return the trigram ending at each token, and each text's token count.

        Texts are left-padded with end tokens, so every token is also a middle word exactly once.
        """
        vocabulary, codes, lengths = tokenize(texts)
        starts = start_offsets(lengths)

        def lag(keys: np.ndarray) -> np.ndarray:
            shifted = np.roll(keys, 1)
            shifted[starts] = self.end
            return shifted

        after = self._keys(vocabulary)[codes]
        middle = lag(after)
        before = lag(middle).astype(np.uint32)
        return (
            Trigrams(self.part_of(middle, after), before, after.astype(np.uint32)),
            lengths,
        )

    def parts(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of salted variants of each word."""
        return self._variants[self._slots(keys)]

    def part_of(self, words: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        """Return each word's key, salted by the hash of the next word."""
        return words + hash_columns(next_words.astype(np.uint32)) % self.parts(words)

    def word_of(self, keys: np.ndarray) -> np.ndarray:
        """Map salted keys back to their unsalted word keys."""
        return np.where(self.is_common(keys), self._words[self._slots(keys)], keys)

    def is_start(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each middle key is the padding before a text's first token."""
        return self.word_of(keys) == self.end

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard whose trie has each middle key as a root."""
        return shard_among(self.shards, keys)

    def is_common(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key or label (a key's lower 32 bits) identifies a common word."""
        return keys < self._numbers

    def counts(self, keys: np.ndarray, rare_counts: np.ndarray | int) -> np.ndarray:
        """Return training counts for common words, falling back to `rare_counts` for the rest."""
        return np.where(
            self.is_common(keys), self._counts[self._slots(keys)], rare_counts
        )

    def unigram(self, keys: np.ndarray, rare_counts: np.ndarray | int) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, reserving mass for one unknown word."""
        return (self.counts(keys, rare_counts) + 1) / (
            self.tokens + self.distinct_tokens + 1
        )

    @cached_property
    def end(self) -> np.uint64:
        """The key of the end token."""
        return self._keys(END_TOKEN)[0]

    def _keys(self, words: np.ndarray) -> np.ndarray:
        indices = find_sorted_indices(self.common, words)
        rare = (words >> 32 << 32) | (
            words % ((1 << 32) - self._numbers) + self._numbers
        )
        return np.where(indices >= 0, self._first_numbers[indices], rare)

    def _by_number(self, word_values: np.ndarray, rare: int) -> np.ndarray:
        variant_counts = self._variants_per_word[self._by_rank]
        return np.append(np.repeat(word_values[self._by_rank], variant_counts), rare)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return indices into the per-ID lookup tables; all rare words map to the last entry."""
        return np.minimum(keys, self._numbers).astype(np.int64)

    @cached_property
    def _variants_per_word(self) -> np.ndarray:
        return self.common_counts // self.variant_tokens + 1

    @cached_property
    def _by_rank(self) -> np.ndarray:
        """The order in which IDs are assigned: most frequent first, as small IDs compress best."""
        return np.argsort(-self.common_counts, kind="stable")

    @cached_property
    def _first_numbers(self) -> np.ndarray:
        base_ids = np.empty(len(self.common), np.uint64)
        base_ids[self._by_rank] = start_offsets(self._variants_per_word[self._by_rank])
        return base_ids

    @cached_property
    def _numbers(self) -> int:
        return int(self._variants_per_word.sum())

    @cached_property
    def _variants(self) -> np.ndarray:
        return self._by_number(self._variants_per_word, rare=1).astype(np.uint64)

    @cached_property
    def _words(self) -> np.ndarray:
        return self._by_number(self._first_numbers, rare=0).astype(np.uint64)

    @cached_property
    def _counts(self) -> np.ndarray:
        return self._by_number(self.common_counts, rare=0)
