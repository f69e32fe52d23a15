"""Dictionary-encoded tokenization of text batches, so each distinct word is processed only once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


class TokenizedTexts(NamedTuple):
    """A tokenized batch: token ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def without_empty(self) -> TokenizedTexts:
        non_empty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        return self._replace(codes=self.codes[non_empty], owners=self.owners[non_empty])

    def divided_around(self, pattern: str) -> TokenizedTexts:
        """Split tokens so that each match of the regex ``pattern`` becomes a separate token."""
        padded = pc.replace_substring_regex(self.vocabulary, pattern, r" \0 ")
        if padded.equals(self.vocabulary):
            return self
        subtokens = split_words(padded)
        n_subtokens = subtokens.counts()
        indices = concat_ranges(
            lengths_to_offsets(n_subtokens)[self.codes], n_subtokens[self.codes]
        )
        text_indices = np.repeat(self.owners, n_subtokens[self.codes])
        return TokenizedTexts(
            subtokens.vocabulary, subtokens.codes[indices], text_indices, self.n_texts
        )

    def reduced_to(self, char_class: str) -> TokenizedTexts:
        """Lowercase tokens, remove characters outside the regex class, and drop empty tokens."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), f"[^{char_class}]+", ""
        )
        encoded = normalized.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return self._replace(vocabulary=encoded.dictionary, codes=codes).without_empty()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    text_indices = lengths_to_parent_indices(token_lists.value_lengths().to_numpy())
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
    ).without_empty()
