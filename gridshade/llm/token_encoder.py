"""Encode batches of text as token ids with a `tokenizers` vocabulary.

The library takes about a microsecond per character. If a tokenizer's config guarantees that words
are tokenized independently, each worker encodes every distinct word once and assembles texts from
the cached ids. The output is identical either way.
"""

import json
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridshade.llm.word_arrays import (
    Words,
    fingerprints,
    find_sorted_indices,
    concat_ranges,
    start_offsets,
)

# Config of a BPE tokenizer that lowercases, drops whitespace and uses an end-of-word suffix.
_WORD_END = "</w>"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# With that config, Latin letters followed by this punctuation form two units, and case is ignored.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = '.,;:!?")*#$%&'
_MOST_REMEMBERED = 3_000_000


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 for null)."""
        return self._ask(texts.fill_null("").to_pylist())

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for batch in batched(texts, 64)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return (
            np.fromiter(chain.from_iterable(id_lists), np.int32, lengths.sum()),
            lengths,
        )


class WordwiseEncoder(TextEncoder):
    """Encoder that caches token ids for up to three million words, then clears the cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(_WORD_END)]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        unit_starts, unit_lengths = self._recall(
            _split_trailing_punctuation(words.vocabulary)
        )
        by_word = np.arange(len(unit_starts)).reshape(2, -1).T.ravel()
        word_ids = self._ids[concat_ranges(unit_starts[by_word], unit_lengths[by_word])]
        word_lengths = unit_lengths.reshape(2, -1).sum(axis=0)

        lengths = word_lengths[words.codes]
        ids = word_ids[concat_ranges(start_offsets(word_lengths)[words.codes], lengths)]
        text_ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(words.counts)]
        return ids, np.diff(text_ends, prepend=0)

    def _forget(self) -> None:
        self._units = np.empty(0, np.uint64)
        self._starts = self._lengths = self._ids = np.empty(0, np.int32)

    def _recall(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's offset and length in `_ids`, encoding and caching any misses first."""
        if len(self._units) > _MOST_REMEMBERED or len(self._ids) > 8 * _MOST_REMEMBERED:
            self._forget()
        encoded = units.dictionary_encode()
        keys = fingerprints(encoded.dictionary)
        order = np.argsort(keys)
        misses = order[find_sorted_indices(self._units, keys[order]) < 0]
        if len(misses):
            ids, starts, lengths = self._learn(encoded.dictionary.take(misses))
            positions = np.searchsorted(self._units, keys[misses])
            self._units = np.insert(self._units, positions, keys[misses])
            self._starts = np.insert(self._starts, positions, starts + len(self._ids))
            self._lengths = np.insert(self._lengths, positions, lengths)
            self._ids = np.concatenate([self._ids, ids])
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._units, keys[order])
        positions = positions[encoded.indices.to_numpy()]
        return self._starts[positions], self._lengths[positions]

    def _learn(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode `units` and return their token ids, start offsets and lengths.

        A letter-only unit has exactly one end-of-word token, so many can be joined for a single
        tokenizer call and split apart afterwards.
        """
        is_letters = pc.match_substring_regex(units, f"^{_LETTERS}$").to_numpy(
            zero_copy_only=False
        )
        strings = units.to_numpy(zero_copy_only=False)
        letter_ids, _ = self._ask(
            [" ".join(batch) for batch in batched(strings[is_letters], 64)]
        )
        ends = np.flatnonzero(self._ends_word[letter_ids]) + 1
        if len(ends) != is_letters.sum():
            is_letters, letter_ids, ends = (
                np.zeros_like(is_letters),
                letter_ids[:0],
                ends[:0],
            )
        other_ids, other_lengths = self._ask(strings[~is_letters].tolist())

        lengths = np.concatenate([np.diff(ends, prepend=0), other_lengths])
        inverse_order = np.argsort(np.argsort(~is_letters, kind="stable"))
        ids = np.concatenate([letter_ids, other_ids])
        return ids, start_offsets(lengths)[inverse_order], lengths[inverse_order]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the worker's cached encoder for a tokenizer's JSON, without padding or truncation."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    wordwise = _is_wordwise(json.loads(definition))
    return WordwiseEncoder(tokenizer) if wordwise else TextEncoder(tokenizer)


def _is_wordwise(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRETOKENIZERS
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and not config["model"].get("dropout")
        and all("<" in token and token.split() == [token] for token in added_tokens)
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return every word's stem, followed by every word's trailing punctuation (empty if none)."""
    is_plain = pc.match_substring_regex(words, f"^{_LETTERS}[{_PUNCTUATION}]*$")
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
    )
    has_suffix = pc.less(pc.binary_length(stems), pc.binary_length(words))
    suffixes = pc.replace_substring_regex(words.filter(has_suffix), _LETTERS, "")
    empty_strings = pa.repeat(pa.scalar("", words.type), len(words))
    return pa.concat_arrays(
        [stems, pc.replace_with_mask(empty_strings, has_suffix, suffixes)]
    )
