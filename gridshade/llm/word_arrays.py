"""Tokenize a batch of texts into NumPy arrays and compute 64-bit word fingerprints."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from texts split on ASCII whitespace.

    Attributes:
        counts: the number of words in each text.
        codes: all words in order, as indices into `vocabulary`.
        vocabulary: the distinct words; may include the empty string, which no code references.
    """

    counts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Tokenize a non-empty array of texts. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        counts = np.add.reduceat(
            is_word, tokens.offsets.to_numpy()[:-1], dtype=np.int64
        )
        return Words(counts, codes[is_word], encoded.dictionary)

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of every word, in order."""
        return fingerprints(self.vocabulary)[self.codes]


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def window_fingerprints(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window (n-gram) of `width` consecutive word fingerprints."""
    count = max(len(word_hashes) - width + 1, 0)
    return hash_columns(
        *(word_hashes[offset : offset + count] for offset in range(width))
    )


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine integer columns into one well-mixed 64-bit hash per row."""
    hashes = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= _GOLDEN
    hashes ^= hashes >> 30
    hashes *= _MIX_FIRST
    hashes ^= hashes >> 27
    hashes *= _MIX_SECOND
    return hashes ^ (hashes >> 31)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with the given lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    shifts = np.repeat(starts - start_offsets(lengths), lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    Packing each index into the low bits of its key and sorting is several times faster than
    `argsort`, especially with duplicate keys. Keys too wide to pack are sorted low bits first.
    """
    keys, index_bits = keys.astype(np.uint64), len(keys).bit_length()
    excess_bits = int(keys.max(initial=0)).bit_length() + index_bits - 64
    if excess_bits > 0:
        low_bits_order = stable_argsort(keys & (1 << excess_bits) - 1)
        return low_bits_order[stable_argsort(keys[low_bits_order] >> excess_bits)]
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= (1 << index_bits) - 1
    return keys.view(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in first-seen order, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)
