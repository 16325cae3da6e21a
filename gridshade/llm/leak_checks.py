"""Detect whether a span of a document leaks a benchmark item."""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

PHRASE_TERMS = 3


class Overlap(NamedTuple):
    """Overlap between a span of text and a benchmark item, measured in terms.

    Attributes:
        subsequence: length of the longest common subsequence.
        longest_run: length of the longest shared run of consecutive terms.
        in_phrases: number of terms covered by shared trigrams, in any order. Uses the smaller of
            the text and item counts, so one occurrence of a phrase can't match all its repeats.
        answer_found: whether the item's answer appears verbatim in the span.
    """

    subsequence: int
    longest_run: int
    in_phrases: int
    answer_found: bool


class BenchmarkItem:
    """A tokenized question and answer; the last `answer_length` terms are the answer."""

    def __init__(self, terms: Sequence[Hashable], answer_length: int) -> None:
        self.length = len(terms)
        self.answer_length = answer_length
        self._places: dict[Hashable, int] = {}
        for pos, term in enumerate(terms):
            self._places[term] = self._places.get(term, 0) | 1 << pos

    def overlap(self, text: Sequence[Hashable]) -> Overlap:
        """Compute the overlap with `text` using bit-parallel dynamic programming."""
        match_masks = [self._places.get(term, 0) for term in text]
        full_mask = unmatched = (1 << self.length) - 1
        for mask in filter(None, match_masks):
            matched = unmatched & mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask

        run_length = 0
        phrase_coverage = 0
        answer_found = False
        run_ends = [
            (pos, end_mask) for pos, end_mask in enumerate(match_masks) if end_mask
        ]
        match_masks.append(0)
        while run_ends:
            run_length += 1
            if run_length == PHRASE_TERMS:
                phrase_coverage = _count_shared_phrase_terms(run_ends)
            if run_length == self.answer_length:
                answer_found = any(
                    end_mask >> (self.length - 1) for _, end_mask in run_ends
                )
            extended = (
                (pos + 1, end_mask << 1 & match_masks[pos + 1])
                for pos, end_mask in run_ends
            )
            run_ends = [(pos, end_mask) for pos, end_mask in extended if end_mask]
        return Overlap(
            self.length - unmatched.bit_count(),
            run_length,
            phrase_coverage,
            answer_found,
        )


def _count_shared_phrase_terms(phrase_ends: Sequence[tuple[int, int]]) -> int:
    """Count terms in shared phrases, given (end position in text, bitmask of ends in item) pairs."""
    text_count, item_mask, prev_pos = 0, 0, -1
    for pos, end_mask in phrase_ends:
        text_count += min(pos - prev_pos, PHRASE_TERMS)
        item_mask, prev_pos = item_mask | end_mask, pos
    for _ in range(1, PHRASE_TERMS):
        item_mask |= item_mask >> 1
    return min(text_count, item_mask.bit_count())


@dataclass(frozen=True)
class LeakRules:
    """Overlap thresholds for flagging a leak.

    Attributes:
        whole_terms: minimum item length for any verbatim match to count as a leak. Shorter items
            can occur by chance, so they only count when they make up the entire text.
        min_terms: minimum number of shared terms for a partial match.
        run_terms: number of consecutive terms that counts as a quotation, regardless of item length.
        copy_share: fraction of an item's terms, matched in order or in reordered phrases, that
            counts as a near-duplicate.
        paraphrase_share: fraction that counts as a paraphrase, if at least `run_terms` terms match.
        question_share: fraction of the question that must match when the answer appears verbatim.
    """

    whole_terms: int = 4
    min_terms: int = 8
    run_terms: int = 13
    copy_share: float = 0.8
    paraphrase_share: float = 0.6
    question_share: float = 0.5

    def is_leak(self, item: BenchmarkItem, overlap: Overlap) -> bool:
        """Return whether the overlap meets any leak rule."""
        lcs_length = overlap.subsequence
        n_shared = max(lcs_length, overlap.in_phrases)
        question_length = item.length - item.answer_length
        min_question_terms = max(self.min_terms, self.question_share * question_length)
        return (
            overlap.longest_run
            >= min(self.run_terms, max(item.length, self.whole_terms))
            or n_shared >= max(self.min_terms, self.copy_share * item.length)
            or n_shared >= max(self.run_terms, self.paraphrase_share * item.length)
            or (
                overlap.answer_found
                and lcs_length - item.answer_length >= min_question_terms
            )
        )

    def leaks_in(self, item: BenchmarkItem, text: Sequence[Hashable]) -> list[Overlap]:
        """Return the overlap of each sliding window of `text` that leaks the item.

        Windows are twice the item's length; in longer ones, common words align by chance.
        """
        full_overlap = item.overlap(text)
        if 0 < full_overlap.longest_run == item.length == len(text):
            return [full_overlap]
        if not self.is_leak(item, full_overlap):
            return []
        starts = range(0, len(text), item.length // 2 + 1)
        overlaps = (
            item.overlap(text[start : start + 2 * item.length]) for start in starts
        )
        return [overlap for overlap in overlaps if self.is_leak(item, overlap)]
