"""Elias-Fano encoding of sorted integers in about 2 + log2(universe / length) bits per value.

Each value is split into low and high bits. The low bits are bit-packed; the high bits are
unary-coded, with a one per value and a zero per bucket boundary (Vigna, "Quasi-succinct
indices", 2013). A sampled select index, costing under one extra bit per value, locates the n-th one
or zero, so a memory-mapped file can be searched in place. All operations are vectorised and are
fastest on sorted queries: closely spaced queries are served by one sequential scan of their range.
"""

import numpy as np

_HEADER_WORDS = 3
# Sampling interval for the high bits, in words.
_SAMPLE_WORDS = 4
# Query batch size, chosen so that the working arrays fit in the per-core CPU cache.
_QUESTIONS_AT_ONCE = 1 << 14
# Scanning this many values sequentially costs about as much as one random lookup.
_SCANNED_PER_QUESTION = 8

_EACH_BYTE = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _EACH_BYTE << 7
_BYTE_BITS = np.arange(256)[:, None] >> np.arange(8) & 1
# Lookup table: entry `8 * byte + n` is the position of the byte's n-th set bit.
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_BITS, kind="stable").ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-decreasing sequence as 64-bit words."""
    values = values.astype(np.uint64)
    size = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(size, 1)).bit_length() - 1, 0)
    indices = np.arange(size, dtype=np.uint64)

    lows = values & np.uint64((1 << width) - 1)
    bit_offsets = indices * np.uint64(width)
    word_idx = (bit_offsets >> 6).view(np.int64)
    shift = bit_offsets & 63
    low_words = np.zeros(size * width // 64 + 2, np.uint64)
    np.add.at(low_words, word_idx, lows << shift)
    np.add.at(low_words[1:], word_idx, lows >> (64 - shift))

    high_bits = np.zeros((size + (max_value >> width)) // 64 * 64 + 128, bool)
    high_bits[((values >> width) + indices).view(np.int64)] = True
    high_words = np.packbits(high_bits, bitorder="little").view(np.uint64)
    header = np.array([size, width, len(low_words)], np.uint64)
    return np.concatenate([header, low_words, high_words])


def sample(words: np.ndarray) -> np.ndarray:
    """Build the select index: counts of zeros before each sampled high word, then counts of ones."""
    high_words = _high_words(words)
    counts = np.bitwise_count(high_words).astype(np.int64)
    ones = (np.cumsum(counts) - counts)[::_SAMPLE_WORDS]
    zeros = np.arange(len(ones)) * 64 * _SAMPLE_WORDS - ones
    return np.concatenate([zeros, ones]).astype(
        np.min_scalar_type(64 * len(high_words))
    )


class EliasFano:
    """A view over encoded words and their `sample` index, which is computed if not provided."""

    def __init__(self, words: np.ndarray, samples: np.ndarray | None = None) -> None:
        self._size, self._width, low_count = words[:_HEADER_WORDS].tolist()
        self._low_mask = np.uint64((1 << self._width) - 1)
        self._low_words = words[_HEADER_WORDS : _HEADER_WORDS + low_count]
        self._high_words = _high_words(words)
        self._samples = (sample(words) if samples is None else samples).reshape(2, -1)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [*map(self._values, _batch_queries(indices.astype(np.int64, copy=False)))]
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        indices, is_match = zip(
            *map(self._successor, _batch_queries(targets)), strict=True
        )
        return np.concatenate(indices), np.concatenate(is_match)

    def _values(self, indices: np.ndarray) -> np.ndarray:
        first = indices.min(initial=self._size)
        end = indices.max(initial=-1) + 1
        if 0 < end - first <= _SCANNED_PER_QUESTION * len(indices):
            return self._scan(first, end)[indices - first]
        return self._decode(indices, self._select(1, indices))

    def _successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        max_target = targets.max(initial=0)
        starts, sizes = self._spans(
            np.array([targets.min(initial=max_target), max_target])
        )
        first, end = starts[0], starts[1] + sizes[1]
        if not 0 < end - first <= _SCANNED_PER_QUESTION * len(targets):
            return self._search(targets)
        values = self._scan(first, end)
        indices = np.searchsorted(values, targets)
        return first + indices, values.take(indices, mode="clip") == targets

    def _scan(self, first: int, end: int) -> np.ndarray:
        """Decode the values in the index range `[first, end)` using only two select operations."""
        start, last = self._select(1, np.array([first, end - 1])).tolist()
        words = self._high_words[start >> 6 : (last >> 6) + 1]
        bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        bit_positions = np.flatnonzero(bits[start & 63 :])[: end - first] + start
        return self._decode(np.arange(first, end), bit_positions)

    def _decode(self, indices: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (bit_positions - indices).view(np.uint64) << self._width | self._lows(
            indices
        )

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute `successor` by binary search within each target's bucket."""
        indices, sizes = self._spans(targets)
        target_lows = targets & self._low_mask

        # Sort by the number of binary search steps needed, so the active searches form a suffix.
        to_search = np.flatnonzero(sizes > 1)
        num_steps = np.frexp(sizes[to_search] - 1)[1].astype(np.uint8)
        to_search = to_search[np.argsort(num_steps, stable=True)]
        lower = indices[to_search] - 1
        size = sizes[to_search]
        keys = target_lows[to_search]
        for num_done in np.cumsum(np.bincount(num_steps))[:-1].tolist():
            half = size[num_done:] >> 1
            lower[num_done:] += half * (
                self._lows(lower[num_done:] + half) < keys[num_done:]
            )
            size[num_done:] -= half
        indices[to_search] = lower + 1

        nearest = self._lows(indices)
        non_empty = sizes > 0
        return indices + (non_empty & (nearest < target_lows)), non_empty & (
            nearest == target_lows
        )

    def _spans(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and size of each target's bucket."""
        # The high bits are zero-padded, so the last bucket is empty and follows all values.
        last_bucket = 64 * len(self._high_words) - self._size - 1
        buckets = np.minimum(targets >> self._width, last_bucket).view(np.int64)
        starts = (self._select(0, np.maximum(buckets - 1, 0)) + 1) * (buckets > 0)
        shift = starts & 63
        remaining_bits = self._high_words[starts >> 6] >> shift.view(np.uint64)
        sizes = np.bitwise_count(remaining_bits & ~(remaining_bits + 1)).astype(
            np.int64
        )
        # A second select is only needed when a run of ones reaches the word boundary.
        truncated = np.flatnonzero(shift + sizes == 64)
        sizes[truncated] = self._select(0, buckets[truncated]) - starts[truncated]
        return starts - buckets, sizes

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        if not self._width:
            return np.zeros(len(indices), np.uint64)
        bit_offsets = indices * self._width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        lows = self._low_words[word_idx] >> shift | self._low_words[1:][word_idx] << (
            64 - shift
        )
        return lows & self._low_mask

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` in the high bits, for each rank n."""
        prefix_counts = self._samples[bit]
        block = (
            np.searchsorted(prefix_counts, ranks.astype(prefix_counts.dtype), "right")
            - 1
        )
        word_idx = block * _SAMPLE_WORDS
        remaining = (ranks - prefix_counts[block]).astype(np.uint8)
        for _ in range(_SAMPLE_WORDS - 1):
            ones = np.bitwise_count(self._high_words[word_idx])
            count = ones if bit else 64 - ones
            advance = remaining >= count
            word_idx += advance
            remaining -= count * advance
        words = self._high_words[word_idx]
        return 64 * word_idx + _select_in_word(words if bit else ~words, remaining)


def _batch_queries(queries: np.ndarray) -> list[np.ndarray]:
    return np.array_split(queries, len(queries) // _QUESTIONS_AT_ONCE + 1)


def _high_words(words: np.ndarray) -> np.ndarray:
    return words[_HEADER_WORDS + int(words[_HEADER_WORDS - 1]) :]


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Locate the set bit with the given rank in each word, checking all eight bytes in parallel."""
    prefix_counts = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _EACH_BYTE
    skip_mask = ((ranks * _EACH_BYTE | _BYTE_MSB_MASK) - prefix_counts) & _BYTE_MSB_MASK
    shift = 8 * np.bitwise_count(skip_mask)
    rank_in_byte = ranks - (prefix_counts << 8 >> shift).astype(np.uint8)
    return (
        shift
        + _SELECT_IN_BYTE[8 * (words >> shift & 255).view(np.int64) + rank_in_byte]
    )
