"""Question answering must not shuffle one row per invoice line and filter combination."""

from datetime import date
from itertools import product

from tallyhouse.operators import joins


def test_prefilter_has_no_false_negatives_even_with_saturated_bitmap(
    spark, monkeypatch
):
    df = spark.range(5_000).selectExpr(
        "nullif(id, 0) AS a", "string(nullif(id % 3, 0)) AS b"
    )
    keys_df = df.where("a IS NULL OR a % 10 = 0")
    for bitmap_words, max_rows in [(2**19, 510), (1, 5_000)]:
        monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words)
        filtered_rows = joins.prefilter_by_keys(df, keys_df, ["a", "b"]).collect()
        assert set(keys_df.collect()) <= set(filtered_rows)
        assert len(set(filtered_rows)) == len(filtered_rows) <= max_rows
