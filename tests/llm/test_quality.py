import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.quality import gumbel_top_k, filter_resampled, resample
from tallyhouse.llm.queries import approved_documents, quality_sample
from tallyhouse.sources.tables import read_tables
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, generate_text


def test_sampling_follows_weights_regardless_of_partitioning(spark, many_blocks):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", f"id % 2 * {math.log(3)}D log_weight"
    )
    ranked = gumbel_top_k(weights, 2000)
    sampled = ranked.where("selected").collect()
    assert len(sampled) == 2000
    assert sum(row.doc_id % 2 for row in sampled) / 2000 == pytest.approx(
        0.75, abs=0.04
    )
    keys = [row.sample_key for row in ranked.orderBy("rank").collect()]
    assert keys == sorted(keys, reverse=True)
    assert set(
        gumbel_top_k(weights.repartition(3), 2000).where("selected").collect()
    ) == set(sampled)
    assert set(gumbel_top_k(weights, 2000, seed=1).where("selected").collect()) != set(
        sampled
    )


def plain_features(text):
    words = text.lower().split()
    shapes = [
        re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word)) for word in text.split()
    ]
    shape_features = [
        (shape, a == b) for shape, a, b in zip(shapes, words, [None, *words])
    ]
    return Counter(
        [*words, *pairwise(words), *shape_features, *pairwise(shape_features)]
    )


def test_weights_and_ranks_match_reference_implementation(spark):
    texts = [
        generate_text(n, 3_000 if n < 2 else 10 + n, ("a", "B")[: 1 + n % 2])
        for n in range(30)
    ]
    feature_counts = list(map(plain_features, texts))
    raw = sum(feature_counts, Counter())
    target = sum(feature_counts[1:9], Counter())
    scale = target.total() / raw.total()
    log_ratios = {
        gram: math.log((target[gram] + 8) / (raw[gram] * scale + 8)) for gram in raw
    }

    docs = documents(spark, list(enumerate(texts)))
    resampled = resample(
        docs, docs.where("doc_id BETWEEN 1 AND 8"), 12, buckets=1 << 20
    )
    actual = sorted(resampled.collect())
    for row, features in zip(actual, feature_counts, strict=True):
        assert row.n_features == features.total()
        assert row.log_weight == pytest.approx(
            sum(n * log_ratios[g] for g, n in features.items())
        )
    by_key = sorted(actual, key=lambda row: -row.sample_key)
    assert [(row.rank, row.selected) for row in by_key] == [
        (n + 1, n < 12) for n in range(30)
    ]


def test_filter_resampled_returns_selected_rows_without_join_or_shuffle(spark):
    docs = documents(
        spark, [(1, None), *[(n, generate_text(n, n)) for n in range(2, 40)]]
    )
    target = docs.where("doc_id > 30")
    filtered = filter_resampled(docs, target, 15)
    assert (
        not re.search("Join|Exchange", get_physical_plan(filtered))
        and filtered.columns == docs.columns
    )
    sampled = resample(docs, target, 15).where("selected")
    assert collect_sorted_rows(filtered.select("doc_id")) == collect_sorted_rows(
        sampled.select("doc_id")
    )


def test_junk_and_empty_texts_are_not_selected(spark):
    good = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)] + [
        (40, generate_text(40, 100_000))
    ]
    # Synthetic junk: all-caps text, a table row and a single repeated word.
    junk = enumerate(
        [
            generate_text(1, 200).upper(),
            generate_text(2, 200).replace(" ", " | "),
            "zzz " * 200,
        ],
        50,
    )
    rows = [
        *good,
        good[0],
        (None, generate_text(60, 200)),
        *junk,
        (60, None),
        (61, ""),
        (62, " \n"),
    ]
    actual = resample(
        documents(spark, rows), documents(spark, [*good[20:], (1, None)])
    ).collect()
    assert sorted(row.rank for row in actual) == list(range(1, len(rows) + 1))
    assert {row.doc_id for row in actual if not row.selected} == {
        50,
        51,
        52,
        60,
        61,
        62,
    }
    lowest_ranked = sorted(actual, key=lambda row: row.rank)[-3:]
    assert [(row.doc_id, row.log_weight) for row in lowest_ranked] == [
        (60, None),
        (61, None),
        (62, None),
    ]


def test_empty_tables_and_explicit_sample_size(spark):
    docs = documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    empty_df = documents(spark, [])
    resampled = resample(docs, empty_df).select("doc_id", "log_weight", "selected")
    assert collect_sorted_rows(resampled) == [
        (1, 0.0, True),
        (2, 0.0, True),
        (3, None, False),
    ]
    assert resample(docs, docs, k=1).where("selected").count() == 1
    assert resample(empty_df, docs).count() == 0


def test_held_out_accuracy(spark, corpus_dir):
    docs, labels = read_tables(spark, corpus_dir, "documents", "labels")
    resampled = resample(docs, approved_documents(docs, labels.where("doc_id % 2 = 0")))
    held_out = resampled.join(labels.where("doc_id % 2 = 1"), "doc_id")
    selection_rates = dict(
        held_out.groupBy("quality").agg(F.expr("avg(int(selected))")).collect()
    )
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.1


def test_quality_sample_scores_every_document(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    scored = quality_sample(spark, corpus_dir)
    assert collect_sorted_rows(scored.select("doc_id")) == collect_sorted_rows(
        docs.select("doc_id")
    )
