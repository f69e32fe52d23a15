"""Bounded-space online best-fit bin packing (Csirik and Johnson, 2001)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import TypeVar

Item = TypeVar("Item")


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _OpenBins:
    """Open bins indexed by free space. Bit ``f`` is set when some bin has ``f`` units free."""

    def __init__(self) -> None:
        self.count = 0
        self._bitset = 0
        self._by_free_space = defaultdict(list)

    def put(self, free_space: int, items: list) -> None:
        self._by_free_space[free_space].append(items)
        self._bitset |= 1 << free_space
        self.count += 1

    def take_fullest(self, min_free_space: int = 0) -> tuple[int, list] | None:
        """Pop the fullest bin with at least ``min_free_space``, using one shift and one bit scan."""
        if not (candidate_bits := self._bitset >> min_free_space):
            return None
        free_space = min_free_space + _lowest_set_bit(candidate_bits)
        items = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return free_space, items


def pack_best_fit(
    sized_items: Iterable[tuple[int, Item]], capacity: int, max_open_bins: int
) -> Iterator[list[Item]]:
    """Pack a stream of ``(size, item)`` pairs, yielding each bin's items when it closes.

    Each item goes into the fullest open bin that fits it, or else into a new bin. A bin closes when
    it is full. If opening a bin would exceed ``max_open_bins``, the fullest is closed first.
    """
    bins = _OpenBins()
    for size, item in sized_items:
        free_space, items = bins.take_fullest(size) or (capacity, [])
        items.append(item)
        if free_space == size:
            yield items
            continue
        if bins.count == max_open_bins:
            yield bins.take_fullest()[1]
        bins.put(free_space - size, items)
    while bins.count:
        yield bins.take_fullest()[1]
