"""A BM25 inverted index that uses block-max WAND to find every item scoring at or above a threshold.

Blocks are item ranges shared by all posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013). This lets NumPy
sum the block maxima for many passages at once, so WAND cursors only scan the few live blocks left after pruning.
"""

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyseq.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_BLOCK_ITEMS = 4
# Maximum number of block upper bounds and postings expanded per batch.
_MAX_CELLS = 2**20
# Guards against floating-point rounding pushing an upper bound below the actual score.
_TOLERANCE = 1e-9


class InvertedIndex:
    """Postings (item, term, impact) with 0-based item ids. A passage's score sums the impacts of its distinct terms."""

    def __init__(
        self, items: np.ndarray, terms: pa.Array, impacts: np.ndarray, threshold: float
    ):
        encoded = terms.dictionary_encode()
        self.terms = encoded.dictionary
        self._threshold = threshold - _TOLERANCE
        term_ids = encoded.indices.to_numpy()
        self._n_blocks = int(items.max(initial=0)) // _BLOCK_ITEMS + 1
        is_minor, self._allowances = self._minor_postings(
            items, np.bincount(term_ids)[term_ids], impacts
        )

        order = np.lexsort((items, term_ids))
        term_ids = term_ids[order]
        self._items = items[order]
        self._impacts = impacts[order]
        is_major = ~is_minor[order]
        self._lists = lengths_to_offsets(
            np.bincount(term_ids, minlength=len(self.terms))
        )

        term_ids = term_ids[is_major]
        blocks = self._items[is_major] // _BLOCK_ITEMS
        run_starts = run_offsets(term_ids, blocks)[:-1]
        self._blocks, self._maxima = blocks[run_starts], np.maximum.reduceat(
            self._impacts[is_major], run_starts
        )
        self._block_lists = lengths_to_offsets(
            np.bincount(term_ids[run_starts], minlength=len(self.terms))
        )

    def term_ids(self, terms: pa.Array) -> np.ndarray:
        """Return the id of each term, or -1 for out-of-vocabulary terms."""
        return pc.index_in(terms, self.terms).fill_null(-1).to_numpy()

    def search(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (passage, item, score) at or above the threshold. Passages are given as distinct term ids."""
        for passage, block in self._live_blocks(terms, offsets):
            for item, score in self._wand(
                terms[offsets[passage] : offsets[passage + 1]], block
            ):
                yield passage, item, score

    def _minor_postings(
        self, items: np.ndarray, doc_freqs: np.ndarray, impacts: np.ndarray
    ):
        """Return a mask of minor postings and a per-block upper bound on their score contribution.

        Minor postings are each item's most common terms, with total impact up to a third of the threshold.
        They have the longest posting lists, so each block uses a constant bound instead of looking them up.
        """
        order = np.lexsort((-doc_freqs, items))
        runs = run_offsets(items[order])
        cumsum = np.cumsum(impacts[order])
        is_minor = np.zeros(len(items), bool)
        is_minor[order] = (
            cumsum - np.repeat(np.append(0, cumsum)[runs[:-1]], np.diff(runs))
            <= self._threshold / 3
        )
        minor_totals = np.bincount(
            items[is_minor], impacts[is_minor], self._n_blocks * _BLOCK_ITEMS
        )
        return is_minor, minor_totals.reshape(-1, _BLOCK_ITEMS).max(axis=1)

    def _live_blocks(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (passage, block) pairs whose score upper bound meets the threshold."""
        lengths = np.diff(self._block_lists)[terms]
        cumulative_cells = lengths_to_offsets(lengths)[
            offsets
        ] + self._n_blocks * np.arange(len(offsets))
        batch_offsets = run_offsets(cumulative_cells[:-1] // _MAX_CELLS)
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            term_slice = slice(offsets[start], offsets[end])
            entries = concat_ranges(
                self._block_lists[terms[term_slice]], lengths[term_slice]
            )
            row_offsets = np.repeat(
                np.arange(end - start) * self._n_blocks,
                np.diff(offsets[start : end + 1]),
            )
            cells = np.repeat(row_offsets, lengths[term_slice]) + self._blocks[entries]
            bounds = np.bincount(
                cells, self._maxima[entries], (end - start) * self._n_blocks
            )
            passages, blocks = np.nonzero(
                bounds.reshape(-1, self._n_blocks) + self._allowances >= self._threshold
            )
            yield from zip((passages + start).tolist(), blocks.tolist())

    def _wand(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Run WAND on one block. The pivot is the first item whose cumulative upper bound meets the threshold."""
        cursors = []
        for start, end in zip(
            self._lists[terms].tolist(), self._lists[terms + 1].tolist()
        ):
            start = bisect.bisect_left(self._items, block * _BLOCK_ITEMS, start, end)
            end = bisect.bisect_left(
                self._items,
                (block + 1) * _BLOCK_ITEMS,
                start,
                min(end, start + _BLOCK_ITEMS),
            )
            if start < end:
                cursors.append(
                    _PostingsCursor(
                        self._items[start:end].tolist(),
                        self._impacts[start:end].tolist(),
                    )
                )
        while True:
            cursors = sorted(
                (cursor for cursor in cursors if cursor.items),
                key=lambda cursor: cursor.items[0],
            )
            pivot_index = np.searchsorted(
                np.cumsum([cursor.maximum for cursor in cursors]), self._threshold
            )
            if pivot_index == len(cursors):
                return
            pivot = cursors[pivot_index].items[0]
            if cursors[0].items[0] == pivot:
                score = sum(
                    cursor.impacts[0] for cursor in cursors if cursor.items[0] == pivot
                )
                if score >= self._threshold:
                    yield pivot, score
                pivot += 1
            for cursor in cursors:
                cursor.advance(pivot)


class _PostingsCursor:
    """Cursor over one term's remaining postings within a block."""

    def __init__(self, items: list[int], impacts: list[float]):
        self.items = items
        self.impacts = impacts
        self.maximum = max(impacts)

    def advance(self, item: int) -> None:
        n_skipped = bisect.bisect_left(self.items, item)
        del self.items[:n_skipped], self.impacts[:n_skipped]
