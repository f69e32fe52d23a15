"""Tokenize texts by splitting them into word-like pieces and caching each piece's token IDs.

A byte-level tokenizer never merges a non-whitespace character with the following space, or a letter
with a punctuation mark. Splitting a text at these boundaries therefore yields the same tokens.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    splitmix64_mix,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 32 << 20
# Each cache slot holds a key (the piece and its length) and up to _SLOT_IDS token IDs.
_KEY_BYTES, _SLOT_IDS = 24, 10
_MAX_CACHE_CREDIT = 3

ID_LIST_TYPE = pa.list_(pa.int32())
# Maps an array of non-null texts to their token IDs, as an array of ``ID_LIST_TYPE``.
Encoder = Callable[[pa.Array], pa.ListArray]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text. Defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer splits text without modifying it and has a token for every byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
        and not any(
            map(
                config["model"].get, ("continuing_subword_prefix", "end_of_word_suffix")
            )
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", ())
        )
    )


def _split_into_pieces(
    texts: pa.Array, is_punctuation: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all texts' pieces and the index of each text's first piece."""
    data, offsets = get_string_buffers(texts)
    # Split before a space only if the previous character is printable ASCII or has a UTF-8 lead byte
    # that no whitespace character uses. Skipping other boundaries just produces longer pieces.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[3:] |= (data[:-2] == 0xE0) | (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_boundary[:-1] &= data == 0x20
    punct_idx = np.flatnonzero(is_punctuation[data[2:]]) + 2
    prev_byte = data[punct_idx - 1] | 0x20
    lead_byte = data[punct_idx - 2]
    # Lead byte 0xC3 covers the Latin-1 letters, but also the multiplication and division signs.
    is_boundary[punct_idx] = (prev_byte >= ord("a")) & (prev_byte <= ord("z")) | (
        lead_byte == 0xC3
    ) & (prev_byte != 0xB7)
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, piece_offsets), np.searchsorted(piece_offsets, offsets)


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one row per list, truncated or zero-padded to ``width``."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows * _length_mask(np.diff(offsets), width)


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0, mode="clip")


class _PieceCache:
    """A fixed-size, direct-mapped cache from short pieces to token IDs, with vectorized lookups.

    Keys are compared byte by byte. An entry gains credit on a hit and loses credit when another
    piece collides with its slot, so rare words do not evict frequent ones.
    """

    def __init__(self, n_bytes: int, max_token_id: int):
        id_dtype = np.min_scalar_type(max_token_id)
        n_slots = max(n_bytes // (_KEY_BYTES + _SLOT_IDS * id_dtype.itemsize + 2), 1)
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((n_slots, _SLOT_IDS), id_dtype)
        self._n_ids, self._credit = np.zeros((2, n_slots), np.int8)

    def encode(self, pieces: pa.Array, encode_missing: Encoder) -> pa.ListArray:
        """Return the token IDs for each piece. Pieces must be distinct and non-empty."""
        data, offsets = get_string_buffers(pieces)
        key_bytes = _to_padded_matrix(data, offsets, _KEY_BYTES)
        key_bytes[:, -1] = np.diff(offsets).clip(max=_KEY_BYTES)
        keys = key_bytes.view(np.uint64)
        fits_in_key = key_bytes[:, -1] < _KEY_BYTES
        hashes = splitmix64_mix(
            reduce(lambda acc, word: splitmix64_mix(acc) + word, keys.T)
        )
        slots = (hashes % np.uint64(len(self._keys))).astype(np.intp)
        is_hit = reduce(np.logical_and, (self._keys.take(slots, axis=0) == keys).T)

        hit_slots = slots[is_hit]
        miss_idx = np.flatnonzero(~is_hit)
        self._credit[hit_slots] = np.minimum(
            self._credit[hit_slots] + 1, _MAX_CACHE_CREDIT
        )
        n_ids = self._n_ids[hit_slots]
        cached_ids = self._ids.take(hit_slots, axis=0)[
            _length_mask(n_ids, _SLOT_IDS)
        ].astype(np.int32)
        encoded_misses = encode_missing(pieces.take(miss_idx).cast(pa.string()))
        self._offer(
            slots[miss_idx], keys[miss_idx], fits_in_key[miss_idx], encoded_misses
        )
        output_order = (
            np.where(is_hit, is_hit.cumsum(), len(hit_slots) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays(
            [to_list_array(cached_ids, n_ids), encoded_misses]
        ).take(output_order)

    def _offer(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        fits_in_key: np.ndarray,
        ids: pa.ListArray,
    ) -> None:
        offsets = ids.offsets.to_numpy()
        n_ids = np.diff(offsets)
        cacheable = np.flatnonzero(fits_in_key & (n_ids <= _SLOT_IDS))
        target_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._credit[target_slots] -= 1
        admitted = cacheable[first_idx[self._credit[target_slots] < 0]]
        evicted_slots = slots[admitted]
        (
            self._keys[evicted_slots],
            self._n_ids[evicted_slots],
            self._credit[evicted_slots],
        ) = (keys[admitted], n_ids[admitted], 0)
        self._ids[evicted_slots] = _to_padded_matrix(
            ids.values.to_numpy(), offsets, _SLOT_IDS
        )[admitted]


class PieceEncoder:
    """Wraps a text encoder with a bounded piece cache, so it is only called for cache misses."""

    def __init__(self, config: dict, encode: Encoder, cache_bytes: int = CACHE_BYTES):
        self._encode = encode
        added_tokens = config.get("added_tokens", ())
        split_chars = set(string.punctuation) - set(
            "".join(token["content"] for token in added_tokens)
        )
        self._is_mark = np.array([chr(byte) in split_chars for byte in range(256)])
        max_token_id = max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in added_tokens),
            ]
        )
        self._cache = _PieceCache(cache_bytes, max_token_id)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Texts must be non-null."""
        pieces, text_offsets = _split_into_pieces(texts, self._is_mark)
        dict_encoded = pieces.dictionary_encode()
        ids = self._cache.encode(dict_encoded.dictionary, self._encode).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
