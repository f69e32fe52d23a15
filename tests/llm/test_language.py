import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language
from tallyhouse.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tallyhouse.llm.queries import document_languages
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_text, fetch_sql_rows, table

# Use ten synthetic languages so that the language bitmask spans more than one byte.
SYLLABLES = {
    f"l{n}": [chr(0x4E00 + 10 * n + i) + "a" for i in range(6)] for n in range(10)
}


def build_examples_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(1, 2000, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    edge_cases = [
        (None, "words"),
        ("l0", None),
        ("digits", "123"),
        ("l0", generate_text(2, 20, SYLLABLES["l9"])),
    ]
    return train_language_model(build_examples_df(spark, rows + edge_cases))


def test_identifies_unseen_texts_and_returns_und_for_texts_without_letters(
    spark, model
):
    texts = [generate_text(3, 5, syllables) for syllables in SYLLABLES.values()]
    texts += [
        generate_text(4, 10, SYLLABLES["l1"])
        + " "
        + generate_text(5, 100_000, SYLLABLES["l2"])
    ]
    rows = list(enumerate([*texts, None, "", "12 + 3!"]))
    docs_df = documents(spark, [*rows, rows[0], (None, texts[0])])
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        *SYLLABLES,
        "l2",
        "und",
        "und",
        "und",
        "l0",
        "l0",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_discounts_hits_from_saturated_bloom_filter(spark, model):
    noise = np.packbits(np.random.default_rng(1).random(1 << 20) < 0.95).tobytes()
    bits = F.when(F.col("lang") == "l0", noise).otherwise(F.col("bits"))
    saturated_model = model._replace(filters=model.filters.withColumn("bits", bits))
    text = generate_text(1, 300, SYLLABLES["l5"]) + " " + generate_text(1, 300)
    assert (
        identify_languages(documents(spark, [(1, text)]), saturated_model)
        .first()
        .lang_pred
        == "l5"
    )


def test_breaks_ties_by_training_size_then_name(spark):
    tied_model = train_language_model(
        build_examples_df(spark, [("a", "tam"), ("c", "tam tam"), ("b", "tam tam")])
    )
    assert_rows(
        identify_languages(documents(spark, [(1, "Tam!")]), tied_model), [(1, "b", 1.0)]
    )


def test_filter_drops_unselected_and_unknown_languages(spark, model):
    texts = [
        generate_text(1, 9, SYLLABLES["l1"]),
        generate_text(1, 9, SYLLABLES["l2"]),
        "незнакомое письмо",
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["l2"]).collect()
    ] == [1]


def test_empty_tables(spark, model):
    empty_model = train_language_model(build_examples_df(spark, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "word")]), empty_model),
        [(1, "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def reference_ngram_counts(text):
    padded = [f" {word} " for word in text.split()]
    ngrams = [
        w[i : i + n]
        for w in padded
        for n in (1, 2, 3, 4)
        for i in range(len(w) - n + 1)
    ]
    return Counter(ngram for ngram in ngrams if ngram != " ")


@pytest.mark.parametrize("bank_size", [256, 2])
def test_predictions_match_exact_ngram_set_reference(spark, bank_size):
    syllables = ["ta", "ren", "mi", "sol", "ka", "du", "lo", "ven", "is"]
    training_texts = {
        f"l{n}": generate_text(n, 60 + 5 * n, syllables[n : n + 5]) for n in range(5)
    }
    counts = {
        lang: reference_ngram_counts(text) for lang, text in training_texts.items()
    }

    def is_typical(ngram, lang):
        frequencies = {
            other: ngrams[ngram] / ngrams.total() for other, ngrams in counts.items()
        }
        return 8 * frequencies[lang] >= max(frequencies.values()) > 0

    rows = [(n % 39, generate_text(100 + n % 39, 6, syllables)) for n in range(40)]
    expected = []
    for doc_id, text in rows:
        ngrams = list(reference_ngram_counts(text).elements())
        scores = {
            lang: np.mean([is_typical(ngram, lang) for ngram in ngrams])
            for lang in training_texts
        }
        expected.append((doc_id, scores))
    trained_model = train_language_model(
        build_examples_df(spark, list(training_texts.items()))
    )
    predictions_df = identify_languages(
        documents(spark, [*rows, (99, None)]), trained_model, bank_size
    )
    *scored_rows, null_text_row = sorted(predictions_df.collect())
    assert null_text_row == (99, "und", 0)
    for row, (_, scores) in zip(
        scored_rows, sorted(expected, key=lambda pair: pair[0]), strict=True
    ):
        assert scores[row.lang_pred] == max(scores.values()) == pytest.approx(row.score)


def test_distinguishes_large_number_of_languages(spark):
    rows = [(f"label {n}", chr(0x4E00 + n) * 3) for n in range(513)]
    docs_df = documents(spark, [(n, text) for n, (_, text) in enumerate(rows)])
    predictions_df = identify_languages(
        docs_df, train_language_model(build_examples_df(spark, rows))
    )
    assert_rows(predictions_df, [(n, lang, 1.0) for n, (lang, _) in enumerate(rows)])


def test_chunking_long_words_preserves_ngrams(monkeypatch):
    def collect_ngrams():
        chunks = language._hash_char_ngrams(
            pa.array(["", "ab", "é" * 30, generate_text(0, 20).replace(" ", "")])
        )
        return sorted(
            pair
            for ngrams, word_indices in chunks
            for pair in zip(ngrams, word_indices)
        )

    unchunked = collect_ngrams()
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", 7)
    assert collect_ngrams() == unchunked


def test_held_out_accuracy(spark, corpus_dir):
    labels = dict(fetch_sql_rows(corpus_dir, "SELECT doc_id, lang FROM documents"))
    predictions = document_languages(spark, corpus_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
