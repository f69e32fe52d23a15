"""Minimal perfect hashing with "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets with an average size of two. Each bucket stores a *pilot*: a
displacement value that maps all of its keys to slots without collisions. A single-key bucket stores
the bitwise complement of that key's slot instead.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA, splitmix64_mix, lengths_to_offsets

PILOT_DTYPE = np.dtype("<i4")


def count_buckets(n_keys: int) -> int:
    return n_keys // 2 + 1


def assign_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (hashes % np.uint64(count_buckets(n_keys))).astype(np.intp)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each hash's slot in ``range(n_keys)``, given its bucket's pilot."""
    displaced = splitmix64_mix(
        hashes + pilots.astype(np.uint64) * GOLDEN_GAMMA
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.intp))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct 64-bit hashes one-to-one onto ``range(len(hashes))``."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = assign_buckets(hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=count_buckets(n_keys))
    sorted_hashes = hashes[np.lexsort((hashes, buckets))]
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)

    # Place the largest buckets first, while most slots are free. Each pilot is tested against all
    # pending buckets of the same size in one vectorized step.
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        for pilot in count():
            if not len(pending):
                break
            keys = sorted_hashes[bucket_offsets[pending, None] + np.arange(size)]
            slots = compute_slots(keys, np.full(1, pilot), n_keys)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros(len(candidates) * size, bool)
            is_first_occurrence[np.unique(slots[candidates], return_index=True)[1]] = (
                True
            )
            placed = candidates[is_first_occurrence.reshape(-1, size).all(axis=1)]
            occupied[slots[placed]], pilots[pending[placed]] = True, pilot
            pending = np.delete(pending, placed)
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
