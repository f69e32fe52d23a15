"""Greedy string tiling of two token sequences, using Running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA

_INITIAL_SEARCH_LENGTH = 32
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
# Marked tokens are overwritten with these sentinels, so that they never match again.
_MARKED_IN_ITEM, _MARKED_IN_TEXT = 0, 1


def _rolling_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash modulo 2^64 of every window, using prefix sums."""
    n_windows = max(len(tokens) - length + 1, 0)
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * np.cumprod(np.full(len(tokens), GOLDEN_GAMMA)), out=sums[1:])
    return (sums[length:] - sums[:n_windows]) * np.cumprod(
        np.full(n_windows, _GOLDEN_GAMMA_INVERSE)
    )


def _find_maximal_matches(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> Iterator[tuple]:
    """Yield ``(-size, item_pos, text_pos)`` for unmarked matches that cannot be extended."""
    item_hashes = _rolling_hashes(item, min_length)
    text_hashes = _rolling_hashes(text, min_length)
    # Index windows by their preceding token too, so that runs of one repeated token do not cause
    # every window to be paired with every other.
    window_index = defaultdict(lambda: defaultdict(list))
    for item_pos, window_hash in enumerate(item_hashes.tolist()):
        window_index[window_hash][
            item[item_pos - 1] if item_pos else _MARKED_IN_ITEM
        ].append(item_pos)
    for text_pos in np.flatnonzero(np.isin(text_hashes, item_hashes)).tolist():
        prev_text_token = text[text_pos - 1] if text_pos else _MARKED_IN_TEXT
        for prev_item_token, item_positions in window_index[
            int(text_hashes[text_pos])
        ].items():
            for item_pos in (
                item_positions if prev_item_token != prev_text_token else ()
            ):
                max_size = min(len(item) - item_pos, len(text) - text_pos)
                mismatches = (
                    item[item_pos : item_pos + max_size]
                    != text[text_pos : text_pos + max_size]
                )
                size = int(mismatches.argmax()) if mismatches.any() else max_size
                if size >= min_length:
                    yield -size, item_pos, text_pos


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(item_pos, text_pos, size)`` for non-overlapping matches, chosen longest first.

    Tokens are 64-bit hashes. Ties between equally long matches are broken by the earliest start in
    the item, then in the text.
    """
    item, text, tiles = item.copy(), text.copy(), []
    search_length = max(min(_INITIAL_SEARCH_LENGTH, len(item)), min_match)
    n_unmarked = len(item)
    while n_unmarked >= min_match:
        heap = sorted(_find_maximal_matches(item, text, search_length))
        while heap:
            negative_size, item_pos, text_pos = heapq.heappop(heap)
            size = -negative_size
            is_unmarked = (
                item[item_pos : item_pos + size] == text[text_pos : text_pos + size]
            )
            if is_unmarked.all():
                item[item_pos : item_pos + size] = _MARKED_IN_ITEM
                text[text_pos : text_pos + size] = _MARKED_IN_TEXT
                tiles.append((item_pos, text_pos, size))
                n_unmarked -= size
            elif is_unmarked.any():
                run_bounds = np.flatnonzero(
                    np.diff(is_unmarked, prepend=False, append=False)
                )
                for start, end in run_bounds.reshape(-1, 2).tolist():
                    if end - start >= search_length:
                        heapq.heappush(
                            heap, (start - end, item_pos + start, text_pos + start)
                        )
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return sorted(tiles)
