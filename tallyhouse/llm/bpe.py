"""Byte-pair encoding (BPE) by backtracking, and decoding through an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair's bytes alone yields the same two tokens. The encoder therefore does
not need to replay merges. It takes the longest match from an Aho-Corasick automaton, tries shorter
tokens while the pair is incompatible, and backtracks from dead ends. Each position is marked as a
dead end at most once, so the running time is linear in the length of the text.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
)
from tallyhouse.llm.pieces import PieceEncoder, is_plain_byte_level, read_tokenizer
from tallyhouse.llm.tasks import map_slices, cache_per_worker, select_texts

# Pre-tokenization pattern of byte-level tokenizers. Tokens never cross these word boundaries.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin letters with an optional leading space, which form a single word in every Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Tokenizer files store these bytes as is, and map the others to code points in order from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CACHED_PAIRS = 250_000
# Pre-tokenization chunk size in characters, and the trailing margin where splits are unreliable.
_STRETCH, _UNSETTLED = 1 << 16, 4


def _build_token_bytes(config: dict) -> dict[int, str]:
    """Map each token id in the vocabulary to its bytes, as a Latin-1 string."""
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    unicode_to_byte = dict(enumerate(unprintable, start=0x100))
    return {
        token: text.translate(unicode_to_byte)
        for text, token in config["model"]["vocab"].items()
    }


def _get_added_tokens(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config.get("added_tokens", ())}


class BacktrackingEncoder:
    """BPE encoder built from the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        token_bytes = _build_token_bytes(config)
        self._n_ids = max(token_bytes) + 1
        # A token's rank is the index of the merge that produces it; -1 for a single byte.
        self._ranks, self._parts = [-1] * self._n_ids, [None] * self._n_ids
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        reachable = {
            token for token, byte_str in token_bytes.items() if len(byte_str) == 1
        }
        for rank, merge in enumerate(config["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # A merge whose parts can never be adjacent has no effect.
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                reachable.add(token)
                self._ranks[token], self._parts[token] = rank, (left, right)
                self._merge_ranks[left * self._n_ids + right] = rank

        # Match on reversed text, so matches ending at a position start there in the original.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths, self._next_shorter = [0] * self._n_ids, [None] * self._n_ids
        bytes_to_token = {token_bytes[token]: token for token in reachable}
        for byte_str, token in bytes_to_token.items():
            self._automaton.add_word(byte_str[::-1], token)
            self._lengths[token] = len(byte_str)
            prefixes = (
                bytes_to_token.get(byte_str[:-i]) for i in range(1, len(byte_str))
            )
            self._next_shorter[token] = next(
                (prefix for prefix in prefixes if prefix is not None), None
            )
        self._automaton.make_automaton()

        # What counts as a letter depends on the Unicode version, so run the pattern with the
        # regex engine of the tokenizers library, which tokenizer files are written for.
        self._find_words = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "isolated"
        ).pre_tokenize_str
        self._added = _get_added_tokens(config)
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_at_added = re.compile(
            f"({'|'.join(longest_first) or '(?!)'})"
        ).split

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible.

        Undoes their merges, latest first, looking for a merge that would cross their boundary.
        """
        ranks, rank_limit = self._ranks, math.inf
        while (
            self._merge_ranks.get(left * self._n_ids + right, rank_limit) >= rank_limit
        ):
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._parts[left][1]
            elif ranks[right] >= 0:
                # Equal-rank merges apply left to right, so one across the boundary wins the tie.
                rank_limit = ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _words(self, text: str) -> Iterator[str]:
        """Pre-tokenize the text into words, one chunk at a time.

        A word that fills a chunk is a run of one character class, so the next chunk can safely
        start inside it.
        """
        word_start = start = 0
        while len(text) - start > _STRETCH:
            next_start = start + _STRETCH - 2 * _UNSETTLED
            for _, (_, end) in self._find_words(text[start : start + _STRETCH]):
                if end <= _STRETCH - _UNSETTLED:
                    yield text[word_start : start + end]
                    word_start = next_start = start + end
            start = next_start
        for _, (_, end) in self._find_words(text[start:]):
            yield text[word_start : start + end]
            word_start = start + end

    def _encode_word(self, word: str) -> array:
        reversed_bytes = word.encode()[::-1].decode("latin-1")
        # Positions count from the word's end. The automaton yields the longest match at each first.
        longest_matches = array("i")
        for position, token in self._automaton.iter(reversed_bytes):
            if position == len(longest_matches):
                longest_matches.append(token)
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._compatible
        tokens = array("i")
        dead_ends = bytearray(len(longest_matches) + 1)
        position = len(longest_matches) - 1
        token = longest_matches[position]
        while True:
            next_position = position - lengths[token]
            is_valid = not dead_ends[next_position]
            if is_valid and tokens:
                pair_key = tokens[-1] * self._n_ids + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                if next_position < 0:
                    return tokens
                position = next_position
                token = longest_matches[next_position]
                continue
            while next_shorter[token] is None:
                dead_ends[position] = True
                token = tokens.pop()
                position += lengths[token]
            token = next_shorter[token]

    def encode(self, text: str) -> array:
        """Encode a text as token ids. Added tokens, such as end-of-text, map directly to their ids."""
        if len(self._compatible) > _CACHED_PAIRS:
            self._compatible.clear()
        ids = array("i")
        for segment in self._split_at_added(text):
            if segment in self._added:
                ids.append(self._added[segment])
            elif _PLAIN_WORD.fullmatch(segment):
                ids += self._encode_word(segment)
            else:
                for word in self._words(segment):
                    ids += self._encode_word(word)
        return ids

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self.encode(text) for text in texts.to_pylist()]
        return to_list_array(
            np.frombuffer(b"".join(encoded), np.int32), list(map(len, encoded))
        )


class _BatchCodec:
    """Encoder and decoder for Arrow batches."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.encode = PieceEncoder(config, BacktrackingEncoder(config))
        token_bytes = {
            token: text.encode("latin-1")
            for token, text in _build_token_bytes(config).items()
        }
        token_bytes |= {
            token: text.encode() for text, token in _get_added_tokens(config).items()
        }
        # Concatenated token bytes with their offsets. Unknown ids map to a trailing empty entry.
        entries = [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
        self._offset_table = pa.array(entries, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        indices = tokens.clip(0, len(self._offset_table) - 1)
        data, offsets = get_string_buffers(self._offset_table.take(indices))
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def supports_backtracking(config: dict) -> bool:
    """Check whether ``BacktrackingEncoder`` can reproduce this tokenizer's ids."""
    model = config["model"]
    return (
        is_plain_byte_level(config)
        and "merges" in model
        and not model.get("ignore_merges")
    )


def _load_codec_source(tokenizer_path: str | None) -> str:
    tokenizer_json = read_tokenizer(tokenizer_path)
    if not supports_backtracking(json.loads(tokenizer_json)):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be encoded by backtracking"
        )
    return tokenizer_json


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``, without adding special tokens or truncating.

    Null or empty text gives an empty list. ``with_decoded`` adds a ``decoded`` column with the
    round-tripped text, computed in the same pass. Duplicate rows are preserved, empty input gives
    no rows, and other columns are ignored. A very long text, even a single unbroken word, needs a
    few dozen times its size in memory.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, _BatchCodec, _load_codec_source(tokenizer_path)
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = get_codec().encode(batch["text"])
        decoded = {"decoded": get_codec().decode(ids)} if with_decoded else {}
        return {"doc_id": batch["doc_id"], "ids": ids, **decoded}

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(select_texts(docs), encode_batch, schema)


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, text)``.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, _BatchCodec, _load_codec_source(tokenizer_path)
    )

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(try_cast(ids AS array<int>), array()) AS ids",
    )
    return map_slices(
        ids_df,
        decode_batch,
        "doc_id long, text string",
        lambda batch: 4 * batch["ids"].value_lengths().to_numpy(),
    )
