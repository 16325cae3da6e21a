"""Store one shard of a trigram model as an Elias-Fano trie (Pibiri and Venturini, 2019).

The trie is rooted at a trigram's middle word, so that one shard holds a trigram together with every
lower-order n-gram and back-off weight needed to compute its probability:

    middle ─┬─ following word              bigram probability
            └─ preceding word              back-off weight of the pair
                 └─ following word         trigram probability

The last level encodes a word as its rank among the middle word's followers, which is much smaller
than its label. Probabilities use interpolated modified Kneser-Ney smoothing and are quantised to
one byte each.

The followers of a split word are partitioned across several tries, and only some of those tries
contain a given preceding word. The back-off weight of such a pair is therefore stored with its
bigram and applied one token early. To compensate, the pair's trigram probabilities are divided by
that weight before they are stored.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridshade.llm import elias_fano
from gridshade.llm.elias_fano import EliasFano
from gridshade.llm.files import atomic_file, open_file
from gridshade.llm.word_arrays import (
    stable_argsort,
    factorize,
    find_sorted_indices,
    run_start_mask,
    start_offsets,
)

NOT_FOUND = -1
_QUANTISATION_STEPS = 256
_FEW_RUNS = 8
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

Sections = dict[str, np.ndarray]


class Trigrams(NamedTuple):
    """Trigrams encoded as a 64-bit key for the middle word and 32-bit labels for its neighbours."""

    middle: np.ndarray
    before: np.ndarray
    after: np.ndarray


class LookupResult(NamedTuple):
    """The result of looking up a batch of trigrams in a shard.

    Attributes:
        log_probability: log10 of the last word's probability. Where `backed_off` is set, this is
            only the sum of the back-off weights, and the unigram log probability must be added.
        backed_off: whether the last word was never seen after the middle word.
        pair_seen: whether the middle word was seen after the first word.
        middle_count: number of occurrences of the middle key in the training data.
        next_backoff: log10 of the back-off weight of the last two words if the last word is split,
            otherwise 0. It is not included in the next token's `log_probability`.
    """

    log_probability: np.ndarray
    backed_off: np.ndarray
    pair_seen: np.ndarray
    middle_count: np.ndarray
    next_backoff: np.ndarray


class SortedKeyTable(NamedTuple):
    """A lookup table with keys in ascending order and one column of values per key."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into `keys` of the keys found in the table, and their values."""
        # An approximate sort is enough to give consecutive searches good memory locality.
        order = stable_argsort(keys >> 24)
        indices = find_sorted_indices(self.keys, keys[order])
        found = np.flatnonzero(indices >= 0)
        return order[found], self.values.take(indices[found], axis=1)


class SharedCounts(NamedTuple):
    """Cross-shard counts needed to build a trie. Empty by default.

    Attributes:
        roots: the global `count_followers` result for a split word, keyed by each of its parts.
        pairs: the global `count_followers` result for pairs that end in a split word, keyed by
            `pack_pair_keys`.
        rare_words: the count of the rare word that ends a bigram, keyed by `pack_pair_keys`.
    """

    roots: SortedKeyTable = SortedKeyTable(np.empty(0, np.uint64), np.empty((4, 0)))
    pairs: SortedKeyTable = SortedKeyTable(np.empty(0, np.uint64), np.empty((4, 0)))
    rare_words: SortedKeyTable = SortedKeyTable(
        np.empty(0, np.uint64), np.empty((1, 0))
    )


class TrieNodes:
    """Distinct trigrams arranged into trie levels, with the counts used for smoothing.

    Bigrams use continuation counts (the number of distinct preceding words). A bigram at the start
    of a text (`is_start`) has no preceding word, so it uses its raw count and has no trigram.
    """

    def __init__(
        self,
        trigrams: Trigrams,
        counts: np.ndarray,
        is_start: np.ndarray | bool = False,
        extra_roots: np.ndarray | None = None,
    ) -> None:
        keys = (
            trigrams.middle
            if extra_roots is None
            else np.append(trigrams.middle, extra_roots)
        )
        self.roots, root = _factorize_words(keys)
        root = root[: len(counts)]
        has_prev = ~np.broadcast_to(is_start, counts.shape)
        self.root_counts = np.bincount(root, counts, len(self.roots)).astype(np.int64)
        self.bigram_root, self.bigram_label, self.bigram = _build_child_nodes(
            root, trigrams.after
        )
        self.bigram_counts = np.bincount(
            self.bigram, np.where(has_prev, 1, counts)
        ).astype(np.int64)
        self.pair_root, self.pair_label, self.trigram_pair = _build_child_nodes(
            root[has_prev], trigrams.before[has_prev]
        )
        self.trigram_bigram = self.bigram[has_prev]
        self.trigram_counts = counts[has_prev]

    def counts_of_counts(self) -> np.ndarray:
        """Return the number of bigrams and of trigrams with each count from 1 to 4."""
        levels = (self.bigram_counts, self.trigram_counts)
        return np.array(
            [np.bincount(np.minimum(level, 5), minlength=5)[1:5] for level in levels]
        )


def pack_pair_keys(first_labels: np.ndarray, second_labels: np.ndarray) -> np.ndarray:
    """Pack each pair of 32-bit word labels into a 64-bit key."""
    return first_labels.astype(np.uint64) << 32 | second_labels.astype(np.uint32)


def count_followers(counts: np.ndarray, contexts: np.ndarray, size: int) -> np.ndarray:
    """Count each context's followers by frequency.

    The result has one column per context. Its rows hold the number of followers with a count of
    1, 2 and 3+, and the sum of all their counts.
    """
    followers = np.bincount(
        (np.minimum(counts, 3) - 1) * size + contexts, minlength=3 * size
    )
    return np.vstack([followers.reshape(3, size), np.bincount(contexts, counts, size)])


def write_trie(
    path: str,
    trigrams: Trigrams,
    counts: np.ndarray,
    unigram_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    is_start: np.ndarray | bool = False,
    key_to_word: Callable[[np.ndarray], np.ndarray] = np.asarray,
    shared_counts: SharedCounts | None = None,
    counts_of_counts: np.ndarray | None = None,
) -> int:
    """Smooth the counts of distinct trigrams, write the trie and return the file size in bytes.

    Args:
        unigram_fn: computes unigram probabilities from word labels and, for rare words, counts.
        is_start: mask of the trigrams that end in a text's first token.
        key_to_word: maps middle keys, which may be parts of split words, to their words.
        shared_counts: counts from the model's other shards, if any.
        counts_of_counts: counts of counts across all shards, if the model has more than one.
    """
    shared_counts = shared_counts or SharedCounts()
    nodes = TrieNodes(trigrams, counts, is_start, shared_counts.roots.keys)
    roots = nodes.roots
    bigram_root = nodes.bigram_root
    pair = nodes.trigram_pair
    if counts_of_counts is None:
        counts_of_counts = nodes.counts_of_counts()
    bigram_discounts, trigram_discounts = map(_estimate_discounts, counts_of_counts)
    words = key_to_word(roots)
    bigram_keys = pack_pair_keys(words[bigram_root], nodes.bigram_label)
    pair_keys = pack_pair_keys(nodes.pair_label, words[nodes.pair_root])

    word_counts = np.bincount(nodes.bigram, counts)
    rare_indices, global_counts = shared_counts.rare_words.find(bigram_keys)
    word_counts[rare_indices] = global_counts[0]
    unigram_probability = unigram_fn(nodes.bigram_label, word_counts)

    root_stats = count_followers(nodes.bigram_counts, bigram_root, len(roots))
    split_indices, global_counts = shared_counts.roots.find(roots)
    root_stats[:, split_indices] = global_counts
    bigram_probability, root_backoff = _interpolate(
        nodes.bigram_counts,
        bigram_root,
        root_stats,
        bigram_discounts,
        unigram_probability,
    )

    pair_stats = count_followers(nodes.trigram_counts, pair, len(pair_keys))
    split_indices, global_counts = shared_counts.pairs.find(pair_keys)
    pair_stats[:, split_indices] = global_counts
    lower_order = bigram_probability[nodes.trigram_bigram]
    trigram_probability, pair_backoff = _interpolate(
        nodes.trigram_counts, pair, pair_stats, trigram_discounts, lower_order
    )

    preapplied = np.ones(len(pair_keys))
    next_backoff = np.ones(len(bigram_keys))
    preapplied[split_indices] = pair_backoff[split_indices]
    split_bigram_indices, global_counts = shared_counts.pairs.find(bigram_keys)
    next_backoff[split_bigram_indices] = _compute_backoff_weights(
        global_counts, trigram_discounts
    )

    bigram_offsets = start_offsets(np.bincount(bigram_root))
    rank = (np.arange(len(bigram_keys)) - bigram_offsets[bigram_root])[
        nodes.trigram_bigram
    ]
    order = stable_argsort(pair * (rank.max(initial=0) + 1) + rank)
    sections = {
        **_encode_sequence("roots", roots),
        **_encode_sequence(
            "root_totals", np.concatenate([[0], np.cumsum(nodes.root_counts)])
        ),
        **_Level.encode("bigrams", bigram_root, nodes.bigram_label, len(roots)),
        **_Level.encode("pairs", nodes.pair_root, nodes.pair_label, len(roots)),
        **_Level.encode("trigrams", pair[order], rank[order], len(pair_keys)),
        **_QuantisedArray.encode("root_backoff", root_backoff),
        **_QuantisedArray.encode("pair_backoff", pair_backoff / preapplied),
        **_QuantisedArray.encode("next_backoff", next_backoff),
        **_QuantisedArray.encode("bigram_probability", bigram_probability),
        **_QuantisedArray.encode(
            "trigram_probability", (trigram_probability / preapplied[pair])[order]
        ),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(data)], data)
            for name, data in sections.items()
        }
    )
    with atomic_file(path) as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)
        return stream.tell()


class Trie:
    """A reader for a stored shard, whose levels are views of the memory-mapped file."""

    def __init__(self, path: str) -> None:
        with open_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        sections = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        self._roots = _load_sequence(sections, "roots")
        self._root_totals = _load_sequence(sections, "root_totals")
        self._bigrams = _Level(sections, "bigrams")
        self._pairs = _Level(sections, "pairs")
        self._trigrams = _Level(sections, "trigrams")
        self._root_backoff = _QuantisedArray(sections, "root_backoff")
        self._pair_backoff = _QuantisedArray(sections, "pair_backoff")
        self._next_backoff = _QuantisedArray(sections, "next_backoff")
        self._bigram_probability = _QuantisedArray(sections, "bigram_probability")
        self._trigram_probability = _QuantisedArray(sections, "trigram_probability")

    def look_up(self, trigrams: Trigrams) -> LookupResult:
        """Look up each trigram, backing off to the longest n-gram seen in training."""
        middle_keys, inverse = _factorize_words(trigrams.middle)
        indices, found = self._roots.successor(middle_keys)
        counts = (self._root_totals[indices + found] - self._root_totals[indices]).view(
            np.int64
        )
        root = np.where(found, indices, NOT_FOUND)[inverse]
        bigram = self._bigrams.find(root, trigrams.after)
        rank = bigram - self._bigrams.first_children(indices)[inverse]
        pair = self._pairs.find(root, trigrams.before)
        trigram = self._trigrams.find(
            np.where(bigram == NOT_FOUND, NOT_FOUND, pair), rank
        )

        lower_order = self._pair_backoff[pair] + np.where(
            bigram == NOT_FOUND,
            self._root_backoff[root],
            self._bigram_probability[bigram],
        )
        return LookupResult(
            np.where(
                trigram == NOT_FOUND, lower_order, self._trigram_probability[trigram]
            ),
            bigram == NOT_FOUND,
            pair != NOT_FOUND,
            counts[inverse],
            self._next_backoff[bigram],
        )


class _Level:
    """One trie level, with nodes grouped by parent and sorted by label.

    Each parent's child labels are offset by the last value stored for the previous parent, which
    makes the whole sequence monotonic.
    """

    def __init__(self, sections: Sections, name: str) -> None:
        self._pointers = _load_sequence(sections, f"{name}_pointers")
        self._labels = _load_sequence(sections, f"{name}_labels")

    @staticmethod
    def encode(
        name: str, parents: np.ndarray, labels: np.ndarray, n_parents: int
    ) -> Sections:
        child_counts = np.bincount(parents, minlength=n_parents)
        pointers = np.concatenate([[0], np.cumsum(child_counts)])
        spans = np.zeros(n_parents, np.int64)
        spans[child_counts > 0] = labels[pointers[1:][child_counts > 0] - 1] + 1
        offsets = start_offsets(spans)
        return {
            **_encode_sequence(f"{name}_pointers", pointers),
            **_encode_sequence(
                f"{name}_labels", np.append(0, offsets[parents] + labels + 1)
            ),
        }

    def first_children(self, parents: np.ndarray) -> np.ndarray:
        """Return the index at which each parent's children start."""
        return self._pointers[parents].view(np.int64)

    def find(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given label, or `NOT_FOUND`."""
        valid = np.flatnonzero(parents != NOT_FOUND)
        # Sort and deduplicate the queries so that memory is accessed in ascending order.
        parent, label, inverse = _build_child_nodes(parents[valid], labels[valid])
        is_run_start = run_start_mask(parent)
        distinct = parent.compress(is_run_start)
        run = np.cumsum(is_run_start) - 1
        start = self.first_children(distinct)
        end = self.first_children(distinct + 1)
        indices, found = self._labels.successor(
            self._labels[start][run] + label.view(np.uint64) + 1
        )
        nodes = np.full(len(parents), NOT_FOUND)
        nodes[valid] = np.where(found & (indices <= end[run]), indices - 1, NOT_FOUND)[
            inverse
        ]
        return nodes


class _QuantisedArray:
    """Log10 values quantised to one byte each, using 256 equal-width bins decoded as bin means."""

    def __init__(self, sections: Sections, name: str) -> None:
        self._codes = sections[f"{name}_codes"]
        self._means = sections[f"{name}_means"]

    @staticmethod
    def encode(name: str, probabilities: np.ndarray) -> Sections:
        logs = np.log10(probabilities)
        lower = logs.min(initial=-1)
        upper = logs.max(initial=0)
        codes = ((upper - logs) / (upper - lower) * (_QUANTISATION_STEPS - 1)).astype(
            np.uint8
        )
        means = np.bincount(codes, logs) / np.maximum(np.bincount(codes), 1)
        return {f"{name}_codes": codes, f"{name}_means": means}

    def __getitem__(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's decoded value, or 0 for `NOT_FOUND`."""
        if not len(self._codes):
            return np.zeros(len(nodes))
        return np.where(nodes == NOT_FOUND, 0.0, self._means.take(self._codes[nodes]))


def _encode_sequence(name: str, values: np.ndarray) -> Sections:
    encoded = elias_fano.encode(values)
    return {name: encoded, f"{name}_samples": elias_fano.sample(encoded)}


def _load_sequence(sections: Sections, name: str) -> EliasFano:
    return EliasFano(sections[name], sections.get(f"{name}_samples"))


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index among them."""
    # Stored records come in a few ascending runs, which a stable sort merges in linear time.
    has_few_runs = np.count_nonzero(keys[1:] < keys[:-1]) < _FEW_RUNS
    order = np.argsort(keys, stable=True) if has_few_runs else stable_argsort(keys)
    sorted_keys = keys[order]
    is_run_start = run_start_mask(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_keys.compress(is_run_start), inverse


def _factorize_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `_factorize`, but deduplicate before sorting, which is faster as words repeat often."""
    unique_words, codes = factorize(words)
    sorted_words, inverse = _factorize(unique_words)
    return sorted_words, inverse[codes]


def _build_child_nodes(
    parents: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (parent, label) nodes in trie order, and each row's node index."""
    label_bits = int(labels.max(initial=0)).bit_length()
    node_keys, inverse = _factorize(parents << label_bits | labels)
    return node_keys >> label_bits, node_keys & (1 << label_bits) - 1, inverse


def _interpolate(
    counts: np.ndarray,
    contexts: np.ndarray,
    stats: np.ndarray,
    discounts: np.ndarray,
    lower_order: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's smoothed probability and each context's back-off weight."""
    discounted = counts - discounts[np.minimum(counts, 3) - 1]
    backoff = _compute_backoff_weights(stats, discounts)
    return discounted / stats[-1][contexts] + backoff[contexts] * lower_order, backoff


def _compute_backoff_weights(stats: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return (discounts[:, None] * stats[:-1]).sum(axis=0) / stats[-1]


def _estimate_discounts(seen: np.ndarray) -> np.ndarray:
    """Estimate Chen-Goodman discounts for counts 1, 2 and 3+, or use defaults on sparse data."""
    if not seen.all():
        return np.array(_DEFAULT_DISCOUNTS)
    count = np.arange(1, 4)
    ratio = seen[0] / (seen[0] + 2 * seen[1])
    return np.clip(
        count - (count + 1) * ratio * seen[1:] / seen[:-1], 0.1, count - 0.01
    )
