"""Text classification: predict a label, such as a category or product heading, from descriptions.

The model is a table of word weights, so training and inference use only joins and aggregates and
scale to any number of words and labels. Each word votes for the labels it co-occurs with, weighted
by how specific it is to each. Duplicate descriptions are processed once in training and scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import normalize_label
from tallyhouse.functions.money import ratio
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.joins import deduplicate_with_counts, skew_safe_join
from tallyhouse.storage import materialize

# Minimum share of a word's occurrences that a label needs to get its vote. A word therefore votes
# for at most ten labels, and a stop word like "KG" for none.
_MIN_SHARE = 0.1
# Decimal sums are order-independent, which keeps ties between labels deterministic.
_WEIGHT_TYPE = "DECIMAL(8,6)"
# Emits one row per distinct word in the text, plus one for the full text.
_EXPLODE_WORDS_EXPR = r"""explode(array_distinct(array_append(
    regexp_extract_all(text, r'(?U)\w+', 0), text
))) AS word"""


@dataclass(frozen=True)
class WordVoteModel:
    """Classifier with ``(word, label)`` weights and a fallback for texts with no known word."""

    weights: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, training_df: DataFrame) -> WordVoteModel:
        """Train on rows of ``text``, ``label`` and occurrence count ``n``."""
        label_counts = training_df.groupBy("label").agg(*alias_columns(n="sum(n)"))
        most_frequent = label_counts.orderBy(F.desc("n"), "label").first()
        # Log-scale the counts so that one best-selling product cannot dominate its words' weights.
        word_label_counts = (
            training_df.selectExpr(_EXPLODE_WORDS_EXPR, "label", "n")
            .groupBy("word", "label")
            .agg(*alias_columns(uses=f"sum(CAST(log2(n + 1) AS {_WEIGHT_TYPE}))"))
        )
        word_counts = word_label_counts.groupBy("word").agg(
            *alias_columns(all_uses="sum(uses)")
        )
        confidence = ratio.sql("uses", "all_uses + 1")
        weights = (
            skew_safe_join(word_label_counts, word_counts, ["word"])
            .where(f"uses >= {_MIN_SHARE} * all_uses")
            .selectExpr(
                "word",
                "label",
                f"CAST(pow({confidence}, 2) AS {_WEIGHT_TYPE}) AS weight",
            )
        )
        return cls(weights, most_frequent.label if most_frequent else None)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` label based on the ``text`` column."""
        words = df.select("text").distinct().selectExpr("text", _EXPLODE_WORDS_EXPR)
        top_labels = (
            skew_safe_join(words, self.weights, ["word"], "inner")
            .groupBy("text", "label")
            .agg(*alias_columns(votes="sum(weight)"))
            .groupBy("text")
            .agg(*alias_columns(predicted="min(struct(-votes, label)).label"))
        )
        predicted = F.coalesce("predicted", F.lit(self.fallback))
        return skew_safe_join(df, top_labels, ["text"]).withColumn(
            "predicted", predicted
        )


def predict_labels(lines: DataFrame, label: str, cutoff_date: date) -> DataFrame:
    """Return each line's actual ``label`` and the one ``predicted`` from its description alone.

    The model is trained only on lines issued before ``cutoff_date``. Labelled lines issued on or
    after that date are flagged ``held_out`` for evaluation.
    """
    features = alias_columns(
        text=f"coalesce({normalize_label.sql('description')}, '')",
        label=label,
        early=f"issue_date < {literal(cutoff_date)}",
    )
    features_df = materialize(lines.select("item_seq", *features))
    training_df = features_df.where("early AND label IS NOT NULL").select(
        "text", "label"
    )
    predictions = WordVoteModel.fit(deduplicate_with_counts(training_df, "n")).predict(
        features_df
    )
    held_out_expr = "early IS FALSE AND label IS NOT NULL AS held_out"
    return predictions.selectExpr("item_seq", "label", "predicted", held_out_expr)


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out line count, correct prediction count and accuracy."""
    n_correct = "count_if(label = predicted)"
    metrics = alias_columns(
        n_lines="count(*)", n_right=n_correct, accuracy=ratio(n_correct, "count(*)")
    )
    return predictions.where("held_out").agg(*metrics)
