"""Binary fuse filters (Graf and Lemire, 2022): approximate membership in a static set at about nine bits per key.

Each key maps to three slots in consecutive segments, whose bytes XOR to its fingerprint. There are no false
negatives, and the false positive rate is 1/256.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

from tallyseq.llm.arrays import mix64


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    fingerprints: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, key_fingerprints = self.locate(keys)
        return (
            np.bitwise_xor.reduce(self.fingerprints[slots], axis=1) == key_fingerprints
        )

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slot indices and the fingerprint of each 64-bit key."""
        hashes = mix64(keys + np.uint64(self.seed))
        length = np.uint64(self.segment_length)
        h0 = hashes % np.uint64(len(self.fingerprints) - 2 * self.segment_length)
        rehashed = mix64(~hashes)
        h1 = (h0 + length) ^ (rehashed >> 8) % length
        h2 = (h0 + 2 * length) ^ (rehashed >> 32) % length
        return np.column_stack([h0, h1, h2]).astype(np.intp), rehashed.astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from 64-bit keys, which may contain duplicates. The result is deterministic."""
    keys = np.unique(keys)
    # Sizing formulas from the paper for three slots per key.
    size = max(len(keys), 2)
    segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 18)
    n_segments = max(
        math.ceil(
            size * max(1.125, 0.875 + 0.25 * math.log(1e6, size)) / segment_length
        ),
        3,
    )
    for seed in itertools.count():
        fuse = FuseFilter(
            seed, segment_length, np.zeros(n_segments * segment_length, np.uint8)
        )
        slots, key_fingerprints = fuse.locate(keys)
        layers = _peel(slots, len(fuse.fingerprints))
        if sum(len(peeled) for peeled, _ in layers) == len(keys):
            for peeled, singleton_slots in reversed(layers):
                fuse.fingerprints[singleton_slots] = key_fingerprints[
                    peeled
                ] ^ np.bitwise_xor.reduce(fuse.fingerprints[slots[peeled]], axis=1)
            return fuse


def _peel(slots: np.ndarray, n_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that map to a singleton slot. Return (key indices, singleton slots) for each round."""
    key_counts = np.bincount(slots.ravel(), minlength=n_slots)
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.arange(len(slots)).repeat(3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((peeled, singleton_slots[first_indices]))
        affected_slots = slots[peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, peeled.repeat(3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
