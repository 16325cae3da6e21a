"""Find exact matches of benchmark items too short to detect by passage cosine similarity."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from gridshade.llm.passages import Terms
from gridshade.llm.word_arrays import find_sorted_indices, window_fingerprints

# Number of trailing terms in an item's lookup key. They contain the answer, so are rarely common.
_SUFFIX_TERMS = 4


class ShortItemIndex:
    """Suffix index of the items with fewer than `below` terms."""

    def __init__(self, items: Terms, below: int) -> None:
        self._numbers: dict[bytes, list[int]] = defaultdict(list)
        suffixes = defaultdict(list)
        for item_idx in np.flatnonzero(
            (items.counts > 0) & (items.counts < below)
        ).tolist():
            item_terms = items.of_text(item_idx)
            self._numbers[item_terms.tobytes()].append(item_idx)
            width = min(len(item_terms), _SUFFIX_TERMS)
            suffixes[width].append(window_fingerprints(item_terms, width)[-1])
        self._endings = {
            width: np.unique(fingerprints) for width, fingerprints in suffixes.items()
        }
        self._below = below

    def search(
        self, terms: Terms, min_substring_terms: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, term offset) for every exact match.

        Items with fewer than `min_substring_terms` terms are only guaranteed to be found when
        they match the entire text.
        """
        for width, suffixes in self._endings.items():
            lengths = range(width, self._below if width == _SUFFIX_TERMS else width + 1)
            fingerprints = window_fingerprints(terms.values, width)
            ends = (
                np.flatnonzero(find_sorted_indices(suffixes, fingerprints) >= 0) + width
            )
            text_indices = np.searchsorted(terms.starts, ends) - 1
            is_candidate = (lengths[-1] >= min_substring_terms) | (
                terms.counts[text_indices] <= lengths[-1]
            )
            for text_idx, end in np.column_stack(
                [text_indices, ends - terms.starts[text_indices]]
            )[is_candidate].tolist():
                text_terms = terms.of_text(text_idx)
                for start in (end - length for length in lengths if length <= end):
                    for item_idx in self._numbers.get(
                        text_terms[start:end].tobytes(), ()
                    ):
                        yield text_idx, item_idx, start
