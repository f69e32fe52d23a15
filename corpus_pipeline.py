"""Corpus pipeline: quality and language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last filter rows and leave
every column unchanged. Rows with a null ``doc_id`` are dropped, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.language import filter_by_language, train_language_model
from tallyhouse.llm.quality import filter_resampled
from tallyhouse.llm.queries import (
    approved_documents,
    read_documents,
    with_token_digests,
)
from tallyhouse.llm.tasks import limit_arrow_batch_size
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents that resemble those labelled as high quality.

    Texts that are null or have no words are dropped. Without positive labels, the rest are kept.
    """
    with limit_arrow_batch_size(spark):
        return filter_resampled(
            docs, approved_documents(docs, read_table(spark, sf_dir, "labels"))
        )


def select_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents whose detected language is in ``languages`` (default: any known language).

    The model is trained on the ``lang`` column of the ``documents`` table, so ``docs`` does not
    need that column. Texts that are null or have no letters are dropped. If no model can be
    trained, only rows with a null ``doc_id`` are dropped.
    """
    training_docs = read_documents(spark, sf_dir)
    with limit_arrow_batch_size(spark):
        if (
            "lang" in training_docs.columns
            and (model := train_language_model(training_docs)).n_languages
        ):
            return filter_by_language(docs, model, languages)
    return docs.where("doc_id IS NOT NULL")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of texts sharing 80% of their 5-word shingles.

    Duplicate rows are kept once. Texts that are null or have no words are kept without clustering.
    """
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(
            docs, SimilarityConfig(shingle_words=5, min_percent=80)
        )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null texts are kept."""
    with limit_arrow_batch_size(spark):
        return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, with digests of the ids and of the decoded text.

    Null text is treated as empty.
    """
    return with_token_digests(encode_documents(docs, with_decoded=True), "ids")


STAGES = [
    ("quality_classifier", select_quality),
    ("language_id", select_languages),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Sequence[str] | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    stage_options = {"language_id": {"languages": languages}}
    with limit_arrow_batch_size(spark):
        for name, stage in STAGES:
            docs = materialize(
                stage(spark, docs, sf_dir, **stage_options.get(name, {}))
            )
    return docs
