"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

Follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Longest common prefix (LCP) lengths
are computed during refinement, as in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017).

A collection is an array of 8-bit symbols in which 0 terminates each string. Terminators never match each other.
"""

import functools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyseq.llm.arrays import run_start_mask, lengths_to_offsets

# The initial sort key packs this many symbols and a position into 64 bits.
_PREFIX_SYMBOLS, _POSITION_BITS = 4, 32


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


def transform(collection: np.ndarray) -> BurrowsWheelerTransform:
    positions = _suffix_array(collection)
    return BurrowsWheelerTransform(collection[positions - 1], positions)


def merge(shards: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of BWT shards so that their suffixes are sorted by the first ``depth`` symbols.

    Only the BWTs are read; suffixes are never compared directly. Each pass stably sorts the rows by symbol, which
    extends the sorted prefix by one symbol. Returns the global row indices in merged order, and the LCP length of
    each row with the previous one, capped at ``depth``.
    """
    symbols = np.concatenate(shards)
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    lf_mapping = np.empty(len(symbols), np.intp)
    for shard, offset in zip(shards, offsets):
        lf_mapping[np.argsort(shard, kind="stable") + offset] = np.arange(
            offset, offset + len(shard)
        )
    terminator_rows = lf_mapping[symbols == 0]
    first_symbols = np.sort(symbols, kind="stable")
    is_fixed_boundary = run_start_mask(first_symbols) | (first_symbols == 0)

    interleave = np.arange(len(symbols))
    interval_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.min_scalar_type(depth))
    take = functools.partial(np.take, mode="wrap")
    for _ in range(depth):
        order = np.argsort(take(symbols, interleave), kind="stable")
        interleave = take(take(lf_mapping, interleave), order)
        interleave[: len(terminator_rows)] = terminator_rows
        is_boundary = is_fixed_boundary | run_start_mask(take(interval_ids, order))
        if is_boundary.all():
            break
        lcp += (~is_boundary).view(np.uint8)
        interval_ids[:] = is_boundary
        np.cumsum(interval_ids, out=interval_ids)
    return interleave, lcp


def _suffix_array(collection: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(collection)
    padded = np.pad(collection, (0, _PREFIX_SYMBOLS))
    prefixes = np.zeros(size, np.uint64)
    unterminated = np.ones(size, bool)
    for shift in range(_PREFIX_SYMBOLS):
        unterminated &= padded[shift : shift + size] > 0
        prefixes = prefixes << 8 | padded[shift : shift + size] * unterminated
    keys = np.sort(prefixes << _POSITION_BITS | np.arange(size, dtype=np.uint64))
    order = (keys & np.uint64(2**_POSITION_BITS - 1)).astype(np.intp)

    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    suffixes = order
    is_group_start = run_start_mask(keys >> _POSITION_BITS) | ~unterminated[order]
    prefix_length = _PREFIX_SYMBOLS
    while len(slots):
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        rank_pairs = ranks[suffixes] << _POSITION_BITS | ranks[suffixes + prefix_length]
        pair_order = np.argsort(rank_pairs)
        order[slots] = suffixes = suffixes[pair_order]
        is_group_start = run_start_mask(rank_pairs[pair_order])
        prefix_length = 2 * prefix_length
    return order
