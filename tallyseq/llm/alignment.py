"""Pairwise sequence alignment. Both algorithms return index pairs that increase in both sequences."""

import bisect
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import numpy as np

Pairs = list[tuple[int, int]]

# Maximum number of cells (one bit each) in a DP table stored for traceback.
_MAX_CELLS = 2**27
# Match masks are built for this many elements at a time to bound memory usage.
_STRIPE = 2**14


def longest_common_subsequence(
    one: Sequence[Hashable], other: Sequence[Hashable], max_cells: int = _MAX_CELLS
) -> Pairs:
    """Compute an exact LCS with bit-parallel DP (Hyyro, 2004), splitting large tables as in Hirschberg (1975)."""
    shared = set(one) & set(other)
    positions, other_positions = (
        [i for i, value in enumerate(seq) if value in shared] for seq in (one, other)
    )
    pairs = _hirschberg_lcs(
        [one[i] for i in positions], [other[i] for i in other_positions], max_cells
    )
    return [(positions[i], other_positions[j]) for i, j in pairs]


def _hirschberg_lcs(one: list, other: list, max_cells: int) -> Pairs:
    if one == other or not one or not other:
        return [(i, i) for i in range(min(len(one), len(other)))]
    if len(one) == 1:
        return [(0, other.index(one[0]))] if one[0] in other else []
    if len(one) * len(other) <= max_cells and len(other) <= _STRIPE:
        return _trace_back(one, other)
    mid = len(one) // 2
    split = int(
        np.argmax(
            _lcs_prefix_lengths(one[:mid], other)
            + _lcs_prefix_lengths(one[: mid - 1 : -1], other[::-1])[::-1]
        )
    )
    right_pairs = _hirschberg_lcs(one[mid:], other[split:], max_cells)
    return _hirschberg_lcs(one[:mid], other[:split], max_cells) + [
        (i + mid, j + split) for i, j in right_pairs
    ]


def _rows(one: list, other: list, carries: list[int]) -> Iterator[int]:
    """Yield a DP row per element of ``one``, with 0 bits where the LCS grows along ``other``. Carries link stripes."""
    masks: dict[Hashable, int] = {}
    for i, value in enumerate(other):
        masks[value] = masks.get(value, 0) | 1 << i
    row = full_mask = (1 << len(other)) - 1
    for i, value in enumerate(one):
        matches = row & masks.get(value, 0)
        total = row + matches + carries[i]
        row, carries[i] = (total | row - matches) & full_mask, total >> len(other)
        yield row


def _lcs_prefix_lengths(one: list, other: list) -> np.ndarray:
    """Return the LCS length between ``one`` and each prefix of ``other``."""
    carries, increments = [0] * len(one), [0]
    for start in range(0, len(other), _STRIPE):
        stripe = other[start : start + _STRIPE]
        for row in _rows(one, stripe, carries):
            last_row = row
        increments += [bit == "0" for bit in reversed(f"{last_row:0{len(stripe)}b}")]
    return np.cumsum(increments)


def _trace_back(one: list, other: list) -> Pairs:
    rows = list(_rows(one, other, [0] * len(one)))
    pairs = []
    i, j = len(one) - 1, len(other) - 1
    while i >= 0 and j >= 0:
        if one[i] == other[j]:
            pairs.append((i, j))
            i, j = i - 1, j - 1
        elif rows[i] >> j & 1:
            j -= 1
        else:
            i -= 1
    return pairs[::-1]


def patience_alignment(text: Sequence[Hashable], template: Sequence[Hashable]) -> Pairs:
    """Align by patience diff: anchor on the LCS of words that occur once in each sequence, then repeat in each gap.

    A globally frequent word is often unique within a gap. Gaps without anchors fall back to matching boundary words.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, other_start, other_end = gaps.pop()
        if start == end or other_start == other_end:
            continue
        unique, other_unique = _unique_word_positions(
            text, start, end
        ), _unique_word_positions(template, other_start, other_end)
        anchors = longest_increasing_subsequence(
            [
                (i, other_unique[word])
                for word, i in unique.items()
                if word in other_unique
            ]
        )
        if not anchors:
            endpoints = ((start, other_start), (end - 1, other_end - 1))
            anchors = [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
        if anchors:
            pairs += anchors
            bounds = [(start - 1, other_start - 1), *anchors, (end, other_end)]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {
        word: i for i, word in enumerate(words[start:end], start) if counts[word] == 1
    }


def longest_increasing_subsequence(pairs: Pairs) -> Pairs:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [
            (pair, chains[pile - 1] if pile else None)
        ]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
