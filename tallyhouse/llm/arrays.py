"""Vectorized helpers for hashing and for ragged arrays (short lists stored in one flat array)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio. It is odd, so multiplying by it is invertible modulo 2^64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(
    symbol_hashes: np.ndarray, parent_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and parent index of each n-gram that does not cross a list boundary."""
    count = max(len(symbol_hashes) - n + 1, 0)
    hashes = symbol_hashes[:count]
    for offset in range(1, n):
        hashes = hashes * GOLDEN_GAMMA + symbol_hashes[offset : offset + count]
    same_parent = parent_indices[:count] == parent_indices[n - 1 : n - 1 + count]
    return splitmix64_mix(hashes[same_parent]), parent_indices[:count][same_parent]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def positions_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    indices = np.arange(len(keys[0]))
    return indices - np.maximum.accumulate(np.where(run_start_mask(*keys), indices, 0))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
