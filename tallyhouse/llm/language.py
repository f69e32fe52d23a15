"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are interleaved, with one bit per language in every slot, so three probes return all languages that
contain an n-gram. The prediction is the language that matches the most n-grams in a text, after
correcting each count for its filter's false positive rate.

The filters are kept in a materialized table and broadcast in banks of bounded size. A model with
more languages than fit in one bank requires one pass over the texts per bank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    splitmix64_mix,
    ngram_hashes,
    lengths_to_parent_indices,
)
from tallyhouse.llm.side_tables import anti_join_ids, broadcast_if_small
from tallyhouse.llm.tasks import (
    map_slices,
    iter_slices,
    select_texts,
    clean_text_column,
)
from tallyhouse.llm.words import TokenizedTexts, split_words
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.joins import expand_copies, skew_safe_join
from tallyhouse.storage import materialize, materialize_with_count

UNDETERMINED = "und"
# Each filter is 128 KiB, so a full bank is 32 MiB.
LANGUAGES_PER_BANK = 256
_CHARACTERS_PER_STEP = 1 << 20
_LONGEST_GRAM = 4
_SLOT_BITS = 20
_PROBES = 3
# Minimum relative frequency of an n-gram within a language. This bounds the filter's load factor.
_LEAST_SHARE = 2.0**-17
# Exclude n-grams that are over this many times more frequent in another language. Otherwise
# quotations and mislabelled examples would eventually add every n-gram to every language.
_MOST_RATIO = 8


class LanguageModel(NamedTuple):
    """Materialized Bloom ``filters``, each with its ``lang``, n-gram ``total`` and packed ``bits``."""

    filters: DataFrame
    n_languages: int


class _BloomFilterBank(NamedTuple):
    """Bit-sliced Bloom filters, where bit ``i`` of each ``slots`` row is for ``languages[i]``."""

    languages: list[str]
    totals: list[int]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def _tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts).reduced_to(r"\p{L}")


def _hash_char_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and word indices of the character n-grams of space-padded words."""
    padded = "".join(f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False))
    all_word_indices = lengths_to_parent_indices(
        pc.utf8_length(vocabulary).to_numpy() + 2
    )
    for start in range(0, len(padded), _CHARACTERS_PER_STEP):
        chunk = slice(start, start + _CHARACTERS_PER_STEP + _LONGEST_GRAM - 1)
        code_points = np.frombuffer(padded[chunk].encode("utf-32-le"), "<u4")
        word_indices = all_word_indices[chunk]
        char_hashes = splitmix64_mix(code_points)
        letter_indices = np.flatnonzero(code_points[:_CHARACTERS_PER_STEP] != ord(" "))
        yield ngram_hashes(char_hashes[letter_indices], word_indices[letter_indices], 1)
        for n in range(2, _LONGEST_GRAM + 1):
            end = _CHARACTERS_PER_STEP + n - 1
            yield ngram_hashes(char_hashes[:end], word_indices[:end], n)


def _bloom_probe_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    signed = ngrams.view(np.int64)
    return [
        (signed >> (probe * _SLOT_BITS)) & ((1 << _SLOT_BITS) - 1)
        for probe in range(_PROBES)
    ]


def _count_ngrams(texts: pa.Array, language: pa.Scalar) -> Iterator[pa.RecordBatch]:
    words = _tokenize_letters(texts)
    word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    for ngrams, word_indices in _hash_char_ngrams(words.vocabulary):
        encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), word_counts[word_indices]
        ).astype(np.int64)
        columns = {
            "lang": pa.repeat(language, len(counts)),
            "gram": encoded.dictionary,
            "n": counts,
        }
        yield pa.record_batch(columns).filter(counts > 0)


def _count_ngrams_per_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches):
        for language in batch["lang"].unique():
            yield from _count_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language)), language
            )


def _build_bloom_filter(profile: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _SLOT_BITS, bool)
    for slots in _bloom_probe_slots(profile["gram"].to_numpy()):
        bits[slots] = True
    language_row = profile.select(["lang", "total"]).slice(0, 1)
    return language_row.append_column("bits", pa.array([np.packbits(bits).tobytes()]))


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model on ``(text, lang)`` rows, ignoring those with a null label or no letters.

    Any number of languages is supported. Empty input gives a model with no languages.
    """
    labelled = examples.select(
        F.col("lang").cast("string").alias("lang"), clean_text_column()
    )
    partial_counts = labelled.where("lang IS NOT NULL").mapInArrow(
        _count_ngrams_per_language, "lang string, gram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    profiles = (
        skew_safe_join(counts, broadcast_if_small(totals), ["lang"], "inner")
        .withColumn("share", F.expr("n / total"))
        .where(F.col("share") >= _LEAST_SHARE)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .where(f"share * {_MOST_RATIO} >= top_share")
        .select("lang", "total", "gram")
    )
    filters = profiles.groupBy("lang").applyInArrow(
        _build_bloom_filter, "lang string, total long, bits binary"
    )
    return LanguageModel(*materialize_with_count(filters))


def _load_filter_bank(filters: DataFrame, names: Sequence[str]) -> _BloomFilterBank:
    rows = filters.where(F.col("lang").isin(list(names))).collect()
    sorted_rows = sorted(rows, key=lambda row: (-row.total, row.lang))
    slots = np.zeros((1 << _SLOT_BITS, -(-len(sorted_rows) // 8)), np.uint8)
    fp_rates = np.zeros(len(sorted_rows))
    for lang_idx, row in enumerate(sorted_rows):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        slots[:, lang_idx // 8] |= bits << (lang_idx % 8)
        fp_rates[lang_idx] = bits.mean() ** _PROBES
    return _BloomFilterBank(
        [row.lang for row in sorted_rows],
        [row.total for row in sorted_rows],
        slots,
        fp_rates,
    )


def _count_hits(
    words: TokenizedTexts, slots: np.ndarray, n_languages: int
) -> np.ndarray:
    """Count filter hits per language (row) and text (column); the last row holds n-gram totals."""
    n_words = len(words.vocabulary)
    hits_per_word = np.zeros((n_languages + 1, n_words), np.int32)
    for ngrams, word_indices in _hash_char_ngrams(words.vocabulary):
        masks = reduce(
            np.bitwise_and,
            (slots.take(probe, axis=0) for probe in _bloom_probe_slots(ngrams)),
        )
        hits_per_word[-1] += np.bincount(word_indices, minlength=n_words)
        for lang_idx in range(n_languages):
            is_hit = masks[:, lang_idx // 8] & (1 << lang_idx % 8) > 0
            hits_per_word[lang_idx] += np.bincount(
                word_indices[is_hit], minlength=n_words
            )
    return np.array(
        [
            np.bincount(words.owners, hits[words.codes], words.n_texts)
            for hits in hits_per_word
        ]
    )


def _predict_with_bank(texts: DataFrame, bank: _BloomFilterBank) -> DataFrame:
    """Replace ``text`` with the top-scoring language's ``lang_pred``, ``share`` and ``total``."""
    broadcast_bank = texts.sparkSession.sparkContext.broadcast(tuple(bank))
    passthrough_schema = texts.drop("text").schema

    def predict_languages(batch: pa.RecordBatch) -> dict:
        languages, totals, slots, fp_rates = broadcast_bank.value
        counts = _count_hits(_tokenize_letters(batch["text"]), slots, len(languages))
        hits, n_ngrams = counts[:-1], counts[-1]
        scores = (hits / np.maximum(n_ngrams, 1) - fp_rates[:, None]) / (
            1 - fp_rates[:, None]
        )
        # Append a sentinel row for "und" that scores below every language.
        scores = np.vstack([scores, np.full(len(batch), -np.inf)])
        best_indices = np.where(n_ngrams > 0, scores.argmax(axis=0), len(languages))
        return {name: batch[name] for name in passthrough_schema.names} | {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_indices),
            "share": scores.max(axis=0),
            "total": np.take([*totals, 0], best_indices),
        }

    schema = f"{passthrough_schema.toDDL()}, lang_pred string, share double, total long"
    return map_slices(texts, predict_languages, schema)


def _predict_across_banks(
    texts: DataFrame, banks: Iterator[_BloomFilterBank]
) -> DataFrame:
    keyed_texts = texts.withColumn("text_key", F.xxhash64("text"))
    bank_predictions = [
        materialize(_predict_with_bank(keyed_texts, bank)) for bank in banks
    ]
    best_prediction = F.expr(
        "min_by(struct(lang_pred, share), struct(-share, -total, lang_pred)) AS best"
    )
    n_copies = F.expr(f"count(*) div {len(bank_predictions)} AS copies")
    best_per_text = (
        union_all(bank_predictions)
        .groupBy("doc_id", "text_key")
        .agg(best_prediction, n_copies)
    )
    return expand_copies(best_per_text.select("doc_id", "best.*", "copies"), "copies")


def identify_languages(
    docs: DataFrame, model: LanguageModel, bank_size: int = LANGUAGES_PER_BANK
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each input row, based only on its full text.

    ``score`` estimates the fraction of the text's n-grams that are characteristic of the language.
    Ties are broken in favour of the language with more training text, then by name. A text that is
    null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. The result does not depend on ``bank_size``. Empty input gives an empty result, and
    other columns are ignored. Very long texts and words are hashed in chunks of bounded size.
    """
    languages = (row.lang for row in model.filters.select("lang").toLocalIterator())
    n_banks = max(-(-model.n_languages // bank_size), 1)
    banks = (
        _load_filter_bank(model.filters, list(islice(languages, bank_size)))
        for _ in range(n_banks)
    )
    texts = select_texts(docs)
    predictions = (
        _predict_with_bank(texts, *banks)
        if n_banks == 1
        else _predict_across_banks(texts, banks)
    )
    return predictions.selectExpr(
        "doc_id", "lang_pred", "least(greatest(share, 0), 1) AS score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep the rows of ``docs`` identified as one of ``languages`` (default: any in the model).

    Predictions must score at least ``min_score``. Rows with a null ``doc_id`` are dropped, as are
    all rows that share an id with a rejected text.
    """
    predicted_lang = F.col("lang_pred")
    is_accepted = (
        predicted_lang != UNDETERMINED
        if languages is None
        else predicted_lang.isin(list(languages))
    )
    predictions = identify_languages(docs, model)
    return anti_join_ids(
        docs, predictions.where(~is_accepted | (F.col("score") < min_score))
    )
