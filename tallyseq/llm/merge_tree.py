"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Each leaf packs a pair's rank into the high bits and its position into the low bits, so the minimum at the root is the
leftmost pair with the lowest rank. A merge updates three leaves in O(log n) each, so a word of n symbols takes
O(n log n) in the worst case. Trees for words of similar length are stored as rows of one array to vectorize the merges.
"""

import numpy as np
import pandas as pd

from tallyseq.llm.arrays import lengths_to_offsets, concat_ranges

_POSITION_BITS = 32
_NO_MERGE = np.iinfo(np.int64).max
_TOMBSTONE = -1
# Number of leaves in a vectorized batch of trees, sized to fit in the CPU cache.
_LEAVES_PER_BATCH = 2**16


class MergeTable:
    """Lookup table of BPE merges, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        # Deduplicate pairs, keeping the rank of the last occurrence.
        pairs = pd.Index(merges[:, 0] << _POSITION_BITS | merges[:, 1])
        is_last = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last]
        self.merged = merges[is_last, 2]

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << _POSITION_BITS | right)
        return np.where(ranks >= 0, ranks << _POSITION_BITS | positions, _NO_MERGE)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to each word until no mergeable pair remains. Return the token ids and word offsets."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    heights = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for height in np.unique(heights[heights > 0]).tolist():
        word_indices = np.flatnonzero(heights == height)
        batch_size = max(_LEAVES_PER_BATCH >> height, 16)
        for start in range(0, len(word_indices), batch_size):
            batch = word_indices[start : start + batch_size]
            positions = concat_ranges(offsets[batch], lengths[batch])
            mask = np.arange(2**height + 1) < lengths[batch, None]
            grid = np.full(mask.shape, _TOMBSTONE)
            grid[mask] = symbols[positions]
            _merge_rows(grid, height, table)
            symbols[positions] = grid[mask]
    keep_mask = symbols != _TOMBSTONE
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _merge_rows(grid: np.ndarray, height: int, table: MergeTable) -> None:
    """Apply merges in place. Each row ends in a sentinel cell, which also precedes the next row's first cell."""
    n_rows, width = len(grid), 2**height
    trees = np.empty((n_rows, 2 * width), np.int64)
    leaves = table.leaves(
        grid[:, :-1].ravel(), grid[:, 1:].ravel(), np.tile(np.arange(width), n_rows)
    )
    trees[:, width:] = leaves.reshape(-1, width)
    for level in reversed(range(height)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    cells = grid.reshape(-1)
    nodes = trees.reshape(-1)
    rows = np.arange(n_rows)
    prev_idx = np.arange(grid.size) - 1
    next_idx = np.arange(grid.size) + 1
    while len(rows := rows[trees[rows, 1] != _NO_MERGE]):
        roots = trees[rows, 1]
        row_starts = rows * (width + 1)
        left = row_starts + (roots & (2**_POSITION_BITS - 1))
        right = next_idx[left]
        predecessor = prev_idx[left]
        successor = next_idx[right]
        cells[left], cells[right] = table.merged[roots >> _POSITION_BITS], _TOMBSTONE
        next_idx[left], prev_idx[successor] = successor, left

        # The first cell of a word has no predecessor, so use the merged cell instead.
        pair_starts = np.concatenate(
            [np.where(predecessor < row_starts, left, predecessor), left, right]
        )
        positions = pair_starts - np.concatenate([row_starts] * 3)
        tree_offsets = np.concatenate([rows * 2 * width] * 3)
        node = positions + width
        nodes[tree_offsets + node] = table.leaves(
            cells[pair_starts], cells[next_idx[pair_starts]], positions
        )
        for _ in range(height):
            child, node = tree_offsets + node, node >> 1
            nodes[tree_offsets + node] = np.minimum(nodes[child], nodes[child ^ 1])
