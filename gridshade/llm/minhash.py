"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-Bit minwise hashing", 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridshade.llm.word_arrays import (
    Words,
    hash_columns,
    concat_ranges,
    run_start_mask,
    start_offsets,
    window_fingerprints,
)

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    With the defaults, a pair at the threshold has a one-in-a-million chance of sharing no band, and
    about the same chance of its estimate falling below the cutoff. At a similarity of 0.8, the
    chance is one in 500 million.

    Attributes:
        shingle_words: words per shingle. A shorter text becomes a single shingle.
        min_percent: minimum Jaccard similarity of a near-duplicate pair, in percent.
        permutations: number of MinHash values per document. Must be a multiple of 64.
        band_rows: MinHash values per LSH band, giving `permutations // band_rows` bands.
        bits: number of low bits kept from each MinHash value: 1, 2, 4 or 8.
        tolerance: standard deviations by which a candidate's estimate may fall below the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 75
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2
    tolerance: float = 5.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.permutations < 64
            or self.permutations % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and permutations a multiple of 64"
            )
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be 1 to 100, and shingle_words at least 1"
            )
        if not 1 <= self.band_rows <= self.permutations:
            raise ValueError("band_rows must be 1 to permutations")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit fingerprints, ignoring ASCII case."""
        words = Words.of(pc.ascii_lower(texts))
        padded_lengths = np.maximum(words.counts, self.shingle_words)
        starts = start_offsets(padded_lengths)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.fingerprints()
        shingles = window_fingerprints(padded, self.shingle_words)
        ends = starts + np.where(
            words.counts > 0, padded_lengths - self.shingle_words + 1, 0
        )
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        )
        return [
            doc_shingles[run_start_mask(doc_shingles)]
            for doc_shingles in sorted_shingles
        ]

    def sketches(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute LSH band keys and packed signature bytes, with one row per shingle set."""
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets, strict=True):
            values = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = (
                    values[start : start + _SHINGLES_PER_BATCH] * self._multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        # Rehash so that low-bit collisions between unequal MinHash values are independent.
        rehashed = hash_columns(min_hashes, np.arange(self.permutations))
        banded_rows = self.permutations // self.band_rows * self.band_rows
        band_keys = hash_columns(
            *(
                rehashed[:, row : banded_rows : self.band_rows]
                for row in range(self.band_rows)
            )
        )
        low_bytes = rehashed.astype(np.uint8)
        bit_planes = [
            np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)
        ]
        return band_keys, np.hstack(bit_planes)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from uint64-packed signatures, correcting for collisions."""
        bit_planes = (candidates ^ signature).reshape(
            len(candidates), self.bits, self.permutations // 64
        )
        mismatches = bit_planes[:, 0]
        for bit in range(1, self.bits):
            mismatches = mismatches | bit_planes[:, bit]
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=1) / self.permutations
        return (match_rate - self._chance) / (1 - self._chance)

    def is_link(
        self, intersection_sizes: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's exact Jaccard similarity meets the threshold."""
        return 100 * intersection_sizes >= self.min_percent * (
            size + other_sizes - intersection_sizes
        )

    @cached_property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to be verified."""
        threshold = self.min_percent / 100
        match_prob = self._chance + (1 - self._chance) * threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - self._chance
        )
        return threshold - self.tolerance * std_dev

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    @cached_property
    def _multipliers(self) -> np.ndarray:
        indices = np.arange(1, self.permutations + 1)
        return (
            hash_columns(np.full_like(indices, self.seed), indices).astype(np.uint32)
            | 1
        )
