"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed features, one on the target text and one on the
raw corpus. A document's importance weight is the ratio of its probabilities under the two models.
Documents are sampled without replacement in proportion to it, using the Gumbel top-k trick.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import ngram_hashes, run_start_mask
from tallyhouse.llm.tasks import text_slice_udf, iter_slices, clean_text_column
from tallyhouse.llm.words import TokenizedTexts, hash_strings, split_words
from tallyhouse.operators.ordering import OrderedGroups, running_sum
from tallyhouse.storage import materialize

BUCKETS = 1 << 16
# Pseudo-count that shrinks the ratio of a rarely seen bucket towards 1.
_SMOOTHING_PRIOR = 8.0
# The default sample size is the number of texts whose perplexity under the target model is at most
# this multiple of their perplexity under the raw model.
_PERPLEXITY_TOLERANCE = 1.25
# Applied in order, these turn "Café,42" into its word shape "Aa,0".
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)


def _extract_hashed_features(
    words: TokenizedTexts, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket and text indices for the unigrams and bigrams of words and of word shapes.

    A shape also encodes whether the word repeats the previous one. Shapes let the models recognise
    all-caps text, symbol runs and repetition even in unseen words.
    """
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    is_repeat = ~run_start_mask(word_hashes, words.owners)
    for tokens in (word_hashes, ~hash_strings(shapes)[words.codes] + is_repeat):
        for n in (1, 2):
            hashes, text_ids = ngram_hashes(tokens, words.owners, n)
            yield (hashes % np.uint64(buckets)).astype(np.intp), text_ids


def compute_log_ratios(
    raw: DataFrame, target: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of each feature bucket's probability in ``target`` to that in ``raw``."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets, np.int64)
        for batch in iter_slices(batches):
            words = split_words(batch["text"])
            model_offsets = batch["model"].to_numpy() * buckets
            for features, text_ids in _extract_hashed_features(words, buckets):
                counts += np.bincount(
                    model_offsets[text_ids] + features, minlength=len(counts)
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    combined = raw.select(F.lit(0).alias("model"), clean_text_column()).union(
        target.select(F.lit(1), clean_text_column())
    )
    partial_counts = combined.mapInArrow(count_features, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * buckets)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    raw_counts, target_counts = counts.reshape(2, buckets)
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + _SMOOTHING_PRIOR) / (expected + _SMOOTHING_PRIOR))


def _importance_weight(spark: SparkSession, log_ratios: np.ndarray) -> Column:
    """Return a ``(n_features, log_weight)`` struct. The weight is null for texts without words."""
    broadcast_ratios = spark.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        weights = np.zeros(len(texts))
        for features, text_ids in _extract_hashed_features(
            split_words(texts), len(broadcast_ratios.value)
        ):
            counts += np.bincount(text_ids, minlength=len(texts))
            weights += np.bincount(
                text_ids, broadcast_ratios.value[features], len(texts)
            )
        masked_weights = pa.array(weights, mask=counts == 0)
        return pa.StructArray.from_arrays(
            [counts, masked_weights], ["n_features", "log_weight"]
        )

    return text_slice_udf(compute_weights, "n_features long, log_weight double")


def _gumbel_noise(seed: int) -> Column:
    uniform = f"(shiftrightunsigned(xxhash64(bigint(doc_id), {seed:d}), 12) + 0.5D) / {2**52}D"
    return F.expr(f"-ln(-ln({uniform}))")


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sample_key``, its descending ``rank``, and a ``selected`` flag for the top ``k`` rows.

    The noise depends only on ``doc_id`` and ``seed``, so retries and reruns give the same sample.
    Ranking uses a range sort, so ``k`` may be most of the corpus. ``weights`` is read twice.
    """
    keyed = weights.withColumn(
        "sample_key", F.col("log_weight") + _gumbel_noise(seed)
    ).selectExpr("*", "coalesce(-sample_key, double('inf')) AS descending")
    ranked = OrderedGroups.of(keyed, [], ["descending", "doc_id"])
    return ranked.with_columns(rank=running_sum("1")).rows.selectExpr(
        *weights.columns,
        "sample_key",
        "rank",
        f"rank <= {k:d} AND sample_key IS NOT NULL AS selected",
    )


def _sample_by_importance(
    docs: DataFrame, importance: Column, k: int | None, seed: int
) -> DataFrame:
    scored = docs.select(
        F.expr("bigint(doc_id) AS doc_id"), importance.alias("importance")
    )
    weights = materialize(scored.select("doc_id", "importance.*"))
    if k is None:
        k = weights.where(
            f"log_weight >= n_features * -ln({_PERPLEXITY_TOLERANCE})"
        ).count()
    return gumbel_top_k(weights, k, seed)


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    *,
    seed: int = 0,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Sample ``k`` documents from ``docs`` so that they resemble the texts in ``target``.

    Returns one row per input row: ``doc_id, n_features, log_weight, sample_key, rank, selected``.
    By default ``k`` is the number of documents that the target model predicts nearly as well as
    the raw model or better, which estimates how much of the corpus is target-like.

    Null texts and texts without words have a null weight, rank last and are never selected. Ties
    are broken by ``doc_id``, and duplicate rows count separately. With an empty target, all weights
    are 1, so the default sample includes every document that has words. Empty ``docs`` give no
    rows, and extra columns are ignored. Every n-gram occurrence counts once, so a very long text
    affects the models in proportion to its length; it needs a few dozen bytes of memory per word.
    """
    return _sample_by_importance(
        docs,
        _importance_weight(
            docs.sparkSession, compute_log_ratios(docs, target, buckets)
        ),
        k,
        seed,
    )


def filter_resampled(
    docs: DataFrame, target: DataFrame, k: int | None = None
) -> DataFrame:
    """Return the rows that ``resample`` selects and that have a ``doc_id``, with all their columns.

    Each row's key is recomputed and compared with the lowest selected key, which avoids joining the
    texts to a list of nearly all ids. All duplicates of the last selected row are kept.
    """
    importance = _importance_weight(docs.sparkSession, compute_log_ratios(docs, target))
    threshold = (
        _sample_by_importance(docs, importance, k, 0)
        .where("selected")
        .agg(F.min("sample_key"))
        .first()[0]
    )
    is_selected = importance["log_weight"] + _gumbel_noise(0) >= F.lit(threshold)
    return docs.where(F.col("doc_id").isNotNull() & is_selected)
