"""Shingle sets and their token-combination signatures (after Wang et al., 2016), per batch slice.

At most ``m = max_missing_tokens(n)`` tokens of a set of size ``n`` can be missing from a similar
set. With tokens sorted by ascending frequency, the two sets must therefore share one of the first
``m + 1`` (prefix filtering). Frequent tokens are not selective on their own, so they are grouped by
frequency class and hash, and a group of class ``k`` matches only if ``k`` of its tokens are shared.
The first ``k - 1`` tokens of such a group prune nothing, so the prefix is extended until it holds
``m + 1`` other tokens. Its signatures are the combinations of ``k`` tokens within each group.

A signature's ``position`` is the number of tokens that must be missing from the other set if this
is the first signature that the two share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    splitmix64_mix,
    ngram_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
)
from tallyhouse.llm.words import split_words

BITMAP_WORDS = 16


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the set sizes."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    n_words = words.counts()
    tokens, text_ids = ngram_hashes(word_hashes, words.owners, shingle_words)
    for n in np.unique(n_words[(n_words > 0) & (n_words < shingle_words)]):
        is_short = (n_words == n)[words.owners]
        short_hashes, short_ids = ngram_hashes(
            word_hashes[is_short], words.owners[is_short], n
        )
        insert_at = np.searchsorted(text_ids, short_ids)
        tokens = np.insert(tokens, insert_at, short_hashes)
        text_ids = np.insert(text_ids, insert_at, short_ids)
    tokens = tokens.view(np.int64)
    for start, end in pairwise(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)).tolist()
    ):
        tokens[start:end].sort()
    is_distinct = run_start_mask(text_ids, tokens)
    return tokens[is_distinct], np.bincount(text_ids[is_distinct], minlength=len(texts))


def parity_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap per set. Hamming distance is a lower bound on the symmetric difference."""
    bitmaps = np.zeros(len(sizes) * BITMAP_WORDS, np.int64)
    word_indices = (
        lengths_to_parent_indices(sizes) * BITMAP_WORDS + (tokens >> 6) % BITMAP_WORDS
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.int64(1) << (tokens & 63))
    return bitmaps


def max_missing_tokens(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    return sizes * (100 - min_percent) // 100


def _group_bits(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """Return log2 of the groups per class, scaled to keep combinations linear in the set size."""
    return np.frexp(np.maximum(max_missing_tokens(sizes, min_percent) // 2, 1))[1] - 1


def _hash_combinations(
    tokens: np.ndarray, classes: np.ndarray, group_ranks: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash and last token index of every combination that ends at one of ``ends``.

    ``tokens`` must be sorted by group.
    """
    signatures = tokens[ends].view(np.uint64)
    starts = ends
    length = 1
    while len(ends):
        is_complete = classes[ends] == length
        yield signatures[is_complete].view(np.int64), ends[is_complete]
        n_choices = np.where(is_complete, 0, group_ranks[starts])
        ends = np.repeat(ends, n_choices)
        starts = concat_ranges(starts - n_choices, n_choices)
        signatures = splitmix64_mix(np.repeat(signatures, n_choices)) + tokens[
            starts
        ].view(np.uint64)
        length += 1


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    n_shared: np.ndarray,
    sizes: np.ndarray,
    min_percent: int,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return set indices, signatures and positions, given each set's shared tokens, rarest first.

    The ``sizes - n_shared`` tokens unique to a set come first in its prefix and need no signature.
    """
    set_ids = lengths_to_parent_indices(n_shared)
    offsets = lengths_to_offsets(n_shared)
    classes = 1 + np.searchsorted(class_limits, frequencies)
    n_unique = sizes - n_shared
    max_missing = max_missing_tokens(sizes, min_percent)
    results = [(set_ids[:0], tokens[:0], tokens[:0])]
    too_small = np.zeros(len(sizes), bool)

    # A pair uses the grouping of its smaller set, so cover every grouping that a match could have.
    max_bits, min_bits = (
        _group_bits(n, min_percent) for n in (sizes, sizes - max_missing)
    )
    for dropped_bits in range((max_bits - min_bits).max() + 1):
        active = max_bits - dropped_bits >= min_bits
        groups = (
            tokens
            & ((np.int64(1) << np.maximum(max_bits - dropped_bits, 0)) - 1)[set_ids]
        )
        order = np.lexsort((groups, classes, set_ids))
        group_ranks = positions_in_runs(set_ids[order], classes[order], groups[order])
        is_counted = np.zeros(len(tokens), bool)
        is_counted[order] = group_ranks >= classes[order] - 1
        cum_counts = lengths_to_offsets(is_counted)
        positions = cum_counts[:-1] + (n_unique - cum_counts[offsets[:-1]])[set_ids]
        in_prefix = is_counted & active[set_ids] & (positions <= max_missing[set_ids])
        ends = np.flatnonzero(in_prefix[order])
        for signatures, last_indices in _hash_combinations(
            tokens[order], classes[order], group_ranks, ends
        ):
            results.append(
                (
                    set_ids[order[last_indices]],
                    signatures,
                    positions[order[last_indices]],
                )
            )
        too_small |= active & (n_unique + np.diff(cum_counts[offsets]) <= max_missing)

    # If two similar sets share no combination, neither had enough tokens to complete its prefix.
    # As a fallback, also index such sets by the single tokens of their standard prefix.
    positions = np.arange(len(tokens)) + (n_unique - offsets[:-1])[set_ids]
    is_fallback = too_small[set_ids] & (positions <= max_missing[set_ids])
    results.append((set_ids[is_fallback], tokens[is_fallback], positions[is_fallback]))

    result_set_ids, signatures, positions = map(np.concatenate, zip(*results))
    order = np.lexsort((positions, signatures, result_set_ids))
    earliest = order[run_start_mask(result_set_ids[order], signatures[order])]
    return result_set_ids[earliest], signatures[earliest], positions[earliest]
