"""Sparse matrices stored as k^2-trees with k = 2 (Brisaboa, Ladra and Navarro, 2009).

A square matrix is recursively split into four quadrants, down to single cells. Each quadrant has
one bit indicating whether it is non-empty, and only non-empty quadrants are split further. The
bits are stored in one array in level order; the children of the n-th set bit start at `4n - 3`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np

from gridshade.llm.word_arrays import run_start_mask

CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class K2Tree:
    """The quadrant bitmap of a matrix and the values of its non-empty cells, in the same order.

    A non-empty quadrant is identified by its 1-based rank among the set bits; 0 means empty.
    """

    bits: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(
        rows: np.ndarray, columns: np.ndarray, values: np.ndarray, depth: int
    ) -> "K2Tree":
        """Build the tree for a matrix of side `2**depth` from its distinct non-empty cells."""
        morton_codes = np.zeros(len(values), np.int64)
        for shift in reversed(range(depth)):
            morton_codes = (
                morton_codes << 2 | (rows >> shift & 1) << 1 | (columns >> shift & 1)
            )
        order = np.argsort(morton_codes)
        morton_codes, levels = morton_codes[order], []
        for _ in range(depth):
            is_first_child = run_start_mask(morton_codes >> 2)
            level = np.zeros((is_first_child.sum(), 4), bool)
            level[np.cumsum(is_first_child) - 1, morton_codes & 3] = True
            levels.insert(0, level.ravel())
            morton_codes = morton_codes[is_first_child] >> 2
        return K2Tree(np.concatenate([[len(values) > 0], *levels]), values[order])

    @staticmethod
    def unpacked(bits: bytes, values: np.ndarray) -> "K2Tree":
        """Build a tree from a packed bitmap; empty bytes represent an empty matrix."""
        return K2Tree(
            np.unpackbits(np.frombuffer(bits or b"\0", np.uint8)).view(bool), values
        )

    def packed_bits(self) -> bytes:
        """Return the bitmap packed into bytes."""
        return np.packbits(self.bits).tobytes()

    @property
    def root(self) -> int:
        """The ID of the root quadrant, which covers the whole matrix."""
        return int(self.bits[0])

    def child(self, quadrants: np.ndarray, row_bit: int, col_bit: int) -> np.ndarray:
        """Return the ID of the selected child of each quadrant."""
        return self._ranks[4 * quadrants + (2 * row_bit + col_bit)]

    def cell_values(self, cells: np.ndarray, defaults: np.ndarray) -> np.ndarray:
        """Return the value of each cell, or its default if the cell is empty."""
        has_value, values = cells > 0, defaults.copy()
        values[has_value] = self.values[cells[has_value] - self._first_cell]
        return values

    @cached_property
    def _ranks(self) -> np.ndarray:
        # Replace the root entry with four zeros so the children of an empty quadrant are empty.
        return np.concatenate(
            [np.zeros(4, np.int64), (np.cumsum(self.bits) * self.bits)[1:]]
        )

    @cached_property
    def _first_cell(self) -> int:
        return np.count_nonzero(self.bits) - len(self.values) + 1


class SparseRows(NamedTuple):
    """A sparse matrix with a per-row default value for empty cells."""

    tree: K2Tree
    defaults: np.ndarray


def compute_row_distances(
    first: SparseRows, second: SparseRows, width: int, depth: int, cost_fn: CostFunction
) -> np.ndarray:
    """Sum `cost_fn` over the first `width` columns for each pair of rows from `first` and `second`.

    Both trees are traversed together, visiting pairs of quadrants that span the same columns. If
    both quadrants are empty the pair is pruned: each row pair it covers gets its width times the
    cost of the row defaults. Only cells set in at least one of the rows are evaluated individually.
    """
    return _DualTreeTraversal(first, second, width, cost_fn).run(depth)


class _QuadrantPairs(NamedTuple):
    """Pairs of equally sized quadrants, with their top rows and shared left column."""

    first: np.ndarray
    second: np.ndarray
    first_top: np.ndarray
    second_top: np.ndarray
    left: np.ndarray

    def at(self, indexer: np.ndarray | slice) -> "_QuadrantPairs":
        return _QuadrantPairs(*(field[indexer] for field in self))


class _DualTreeTraversal:
    def __init__(
        self, first: SparseRows, second: SparseRows, width: int, cost_fn: CostFunction
    ) -> None:
        self.first = first
        self.second = second
        self.width = width
        self.price = cost_fn
        self.sums = np.zeros((len(first.defaults), len(second.defaults)), np.int64)
        # 2D difference array of the widths of empty quadrant pairs, over the row pairs they cover.
        self.corners = np.zeros(np.add(self.sums.shape, 1), np.int64)
        # Comparing a matrix with itself only requires the upper triangle.
        self.symmetric = first is second

    def run(self, depth: int) -> np.ndarray:
        roots = np.array(
            [[self.first.tree.root], [self.second.tree.root], [0], [0], [0]]
        )
        self._visit(_QuadrantPairs(*roots), 1 << depth)
        empty_columns = self.corners.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
        self.sums += empty_columns * self.price(
            self.first.defaults[:, None], self.second.defaults
        )
        return (
            np.triu(self.sums) + np.triu(self.sums, 1).T
            if self.symmetric
            else self.sums
        )

    def _visit(self, pairs: _QuadrantPairs, side: int) -> None:
        both_empty = (pairs.first == 0) & (pairs.second == 0)
        if both_empty.any():
            self._note_empty(pairs.at(both_empty), side)
            pairs = pairs.at(~both_empty)
        if side == 1:
            self._price_cells(pairs)
            return
        for start in range(0, len(pairs.left), _PAIRS_PER_BATCH):
            batch = pairs.at(slice(start, start + _PAIRS_PER_BATCH))
            self._visit(self._quarters(batch, side // 2), side // 2)

    def _quarters(self, pairs: _QuadrantPairs, child_side: int) -> _QuadrantPairs:
        """Expand each pair into its eight child pairs, dropping those that are out of bounds."""
        child_groups = [
            (
                self.first.tree.child(pairs.first, first_row_bit, col_bit),
                self.second.tree.child(pairs.second, second_row_bit, col_bit),
                pairs.first_top + first_row_bit * child_side,
                pairs.second_top + second_row_bit * child_side,
                pairs.left + col_bit * child_side,
            )
            for first_row_bit, second_row_bit, col_bit in product((0, 1), repeat=3)
        ]
        children = _QuadrantPairs(*map(np.concatenate, zip(*child_groups, strict=True)))
        mask = (children.first_top < self.sums.shape[0]) & (
            children.second_top < self.sums.shape[1]
        )
        if self.symmetric:
            mask &= children.first_top <= children.second_top
        return children.at(np.flatnonzero(mask & (children.left < self.width)))

    def _note_empty(self, pairs: _QuadrantPairs, side: int) -> None:
        widths = np.minimum(self.width - pairs.left, side)
        first_end = np.minimum(pairs.first_top + side, self.sums.shape[0])
        second_end = np.minimum(pairs.second_top + side, self.sums.shape[1])
        np.add.at(self.corners, (pairs.first_top, pairs.second_top), widths)
        np.add.at(self.corners, (pairs.first_top, second_end), -widths)
        np.add.at(self.corners, (first_end, pairs.second_top), -widths)
        np.add.at(self.corners, (first_end, second_end), widths)

    def _price_cells(self, cells: _QuadrantPairs) -> None:
        costs = self.price(
            self.first.tree.cell_values(
                cells.first, self.first.defaults[cells.first_top]
            ),
            self.second.tree.cell_values(
                cells.second, self.second.defaults[cells.second_top]
            ),
        )
        flat_indices = cells.first_top * self.sums.shape[1] + cells.second_top
        np.add.at(self.sums.ravel(), flat_indices, costs)
